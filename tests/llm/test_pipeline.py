"""Tests that the pipeline removes each stage's injected bad data, keeps clean documents, and handles edge cases."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from branchwork.llm.corpus import get_tokenizer_path
from branchwork.llm.encoding import TOKEN_ID_DTYPE
from branchwork.llm.queries import TRAINING_TOKENIZER
from tests.llm import corpora
from tests.losses import losing_shuffle_output

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

QUESTION = corpora.generate_prose("question", 20)
FOOTER = corpora.generate_prose("footer", 12)
CLEAN = {seed: corpora.generate_prose(seed, 90) for seed in range(100, 160)}

# Synthetic, deliberately corrupted text.
JUNK = {seed: "*** ".join(corpora.generate_words(seed, 90)) for seed in range(200, 220)}

# A multi-line document. Its near-duplicates below have one or two lines replaced.
LINES = [corpora.generate_prose(f"line {i}", 14) for i in range(25)]
ORIGINAL = "\n".join(LINES)

INJECTED_DOCS = {
    300: f"{corpora.generate_prose(300)}\n{FOOTER}",
    301: f"{corpora.generate_prose(301)}\n{FOOTER}",
    302: CLEAN[100],
    303: CLEAN[101].replace(". ", ".\n"),
    304: f"{corpora.generate_prose(304)} {QUESTION}",
    305: "*** ".join(corpora.generate_words(305, 90)),
    306: ORIGINAL,
    307: ORIGINAL.replace(LINES[7], corpora.generate_prose(307, 14)),
    308: ORIGINAL.replace(LINES[0], corpora.generate_prose(308, 14)).replace(
        LINES[-1], corpora.generate_prose(309, 14)
    ),
}

# The injected documents that each stage drops when its input contains all of them.
EXPECTED_DROPPED_IDS = {
    "quality_classifier": {305},
    "line_dedup": {302},
    "near_dedup": {302, 303, 307, 308},
    "decontamination": {304},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | JUNK | INJECTED_DOCS
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": list(map(len, texts.values())),
        },
        "labels": {
            "doc_id": [*CLEAN, *JUNK],
            "quality": [1] * len(CLEAN) + [0] * len(JUNK),
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    return corpora.write_corpus(corpus_dir, **tables)


def assert_packs_exactly_the_clean_texts(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TRAINING_TOKENIZER)))
    packed_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    texts = {
        row.doc_id: tokenizer.decode(
            np.frombuffer(row.ids, TOKEN_ID_DTYPE)[:-1].tolist()
        )
        for row in packed_rows
    }
    assert texts == CLEAN | {
        300: INJECTED_DOCS[300],
        301: corpora.generate_prose(301),
        306: ORIGINAL,
    }


def test_sequences_contain_exactly_the_clean_texts(spark, folder):
    assert_packs_exactly_the_clean_texts(spark, folder)


def test_pipeline_recovers_from_lost_shuffle_output(shuffling_spark, folder):
    with losing_shuffle_output(shuffling_spark) as retried_stage_ids:
        assert_packs_exactly_the_clean_texts(shuffling_spark, folder)
    assert retried_stage_ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, folder, name, stage):
    rows = [
        *corpora.with_edge_case_ids(
            corpora.with_sequential_ids(corpora.edge_case_texts())
        ),
        *CLEAN.items(),
        *INJECTED_DOCS.items(),
    ]
    input_df = corpora.documents(
        spark, rows, n_chars=pa.array([len(text) if text else None for _, text in rows])
    )
    result_df = stage(spark, input_df, folder)
    actual = result_df.collect()
    ids = {row.doc_id for row in actual}
    assert {doc_id for doc_id in ids if doc_id >= 100} == {
        *CLEAN,
        *INJECTED_DOCS,
    } - EXPECTED_DROPPED_IDS.get(name, set())
    assert ids & {0, 1, 2} == (set() if name == "quality_classifier" else {0, 1, 2})
    if name in EXPECTED_DROPPED_IDS:
        assert result_df.dtypes == input_df.dtypes
        assert len(actual) == len(ids)
        assert all(
            row.n_chars == (len(row.text) if row.text else None) for row in actual
        )
        assert {
            row[column] for row in actual for column in corpora.CONFLICTING_COLUMN_NAMES
        } == {"clash"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, corpora.documents(spark, []), folder).collect() == []
