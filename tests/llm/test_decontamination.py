"""Compare winnowing-based contamination detection with a brute-force search for every window at every position."""

import random
import re
from unittest import mock

import pyarrow as pa
import pytest

from branchwork.definitions import load_sql_definition
from branchwork.llm.decontamination import find_contamination
from branchwork.llm.queries import benchmark_overlap
from branchwork.llm.tasks import Lookup
from tests.llm import corpora
from tests.support import assert_same_rows


def make_benchmark_df(spark, items):
    ids, texts = (
        pa.array([item[column] for item in items], pa.string()) for column in (0, 1)
    )
    return spark.createDataFrame(pa.table({"size": ids, "item_id": ids, "text": texts}))


def brute_force(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.lower(text))
        )

    windows = {}
    for item_id, text in items:
        for window in corpora.shingle_set(tokenize(text), 10):
            windows.setdefault(window, set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        spans = [
            (start, start + size)
            for size in set(map(len, windows))
            for start in range(len(words) - size + 1)
        ]
        hits = [(start, end) for start, end in spans if words[start:end] in windows]
        matched_ids = {
            item_id for start, end in hits for item_id in windows[words[start:end]]
        } - {None}
        yield doc_id, len(words), sorted(matched_ids), sorted(
            {position for span in hits for position in range(*span)}
        )


@pytest.mark.parametrize("session, gram_words", [("spark", 5), ("shuffling_spark", 3)])
def test_contamination_matches_brute_force(request, session, gram_words):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    question = corpora.generate_words("question", 40)
    items = [
        *[("long", " ".join(question))] * 2,
        ("overlap", " ".join(question[25:] + ["more"] * 3)),
        *(
            (f"few{size}", " ".join(rng.choices("xy", k=size)))
            for size in (4, 7, 9, 10, 11, 25)
        ),
        *(
            ("one", "ONE!"),
            ("chant", "la " * 12),
            (None, "123, 456"),
            ("blank", "?!"),
            ("null", None),
        ),
    ]
    texts = [
        *corpora.edge_case_texts(),
        *(
            f"Start, {'-'.join(question[start : start + size])} end"
            for start in range(30)
            for size in (9, 10, 14)
        ),
        *(" ".join(question[:6]), " ".join(question[6:12])),
        *(" ".join(rng.choices("xy", k=size)) for size in range(0, 200, 5)),
    ]
    rows = corpora.with_edge_case_ids(corpora.with_sequential_ids(texts))
    result_df = find_contamination(
        corpora.documents(spark, rows),
        make_benchmark_df(spark, items),
        gram_words=gram_words,
    )
    assert_same_rows(result_df, list(brute_force(rows, items)))


def test_join_size_is_linear_in_documents_plus_items_with_shared_prefix(spark):
    count = 1_000
    prefix = " ".join(corpora.generate_words("stem", 9))
    join_sizes = []
    original_join = Lookup.join
    rows = [(i, f"before{i} {prefix} after{i}") for i in range(count)]
    items = [(str(i), f"{prefix} after{i * count}") for i in range(count)]

    def join_and_count(*args, **kwargs):
        join_sizes.append((joined_df := original_join(*args, **kwargs)).count())
        return joined_df

    with mock.patch.object(Lookup, "join", join_and_count):
        result_df = find_contamination(
            corpora.documents(spark, rows), make_benchmark_df(spark, items)
        )
    assert_same_rows(result_df, list(brute_force(rows, items)))
    assert count / 2 < max(join_sizes) <= 2 * count


def test_empty_tables(spark):
    assert (
        find_contamination(
            corpora.documents(spark, []), make_benchmark_df(spark, [("a", "some item")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        corpora.documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, 2, [], [])]


def test_sample_matches_sql_definition(spark, sample):
    corpora.assert_matches_corpus_sql(
        benchmark_overlap(spark, sample),
        sample,
        load_sql_definition("benchmark_overlap"),
    )
