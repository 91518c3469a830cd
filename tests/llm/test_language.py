"""Tests for language identification: parity with a Python reference, held-out accuracy, backoff and edge cases."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from branchwork.llm.language import identify_languages, fit_language_profiles
from branchwork.llm.queries import document_languages
from tests.llm import corpora
from tests.support import assert_same_rows

EXAMPLES = [
    ("en", "the weather and the thinking within nothing both"),
    ("de", "die Übung und die Zeitung schön Schwierigkeit both"),
    ("ru", "это хорошая погода сегодня"),
    ("ja", "日本語のテキストです"),
    (None, "unlabelled words"),
    ("xx", None),
]


@pytest.fixture(scope="module")
def profiles(spark):
    languages, texts = zip(*EXAMPLES)
    return fit_language_profiles(
        corpora.documents(
            spark, corpora.with_sequential_ids(texts), lang=pa.array(languages)
        )
    )


def test_known_words_take_precedence_and_unseen_words_back_off_to_shorter_ngrams(
    spark, profiles
):
    known = {"THE": "en", "ÜBUNG!": "de"}
    expected = known | {
        "Leitung": "de",
        "sinking": "en",
        "ПОГОДНЫЙ": "ru",
        "語": "ja",
        "qqöqq": "de",
    }
    predictions = identify_languages(
        corpora.documents(spark, corpora.with_sequential_ids(expected)), profiles
    ).collect()
    assert profiles.languages == ["de", "en", "ja", "ru"]
    assert [row.lang_pred for row in sorted(predictions)] == list(expected.values())


def identify_languages_reference(examples, texts, longest):
    def get_features(word, size):
        padded = word if size == 1 else f" {word} "
        return (
            [padded[start : start + size] for start in range(len(padded) - size + 1)]
            if size
            else [word]
        )

    counts = [
        [
            Counter(gram for word in text.split() for gram in get_features(word, size))
            for text in examples.values()
        ]
        for size in range(longest + 1)
    ]

    def score_feature(gram, profile):
        return (
            int(math.log(profile[gram] * (400_000 / profile.total())) * 2**16)
            if gram in profile
            else 0
        )

    def score_word(word):
        for size in (0, *range(longest, 0, -1)):
            if known := [
                gram
                for gram in get_features(word, size)
                if any(gram in profile for profile in counts[size])
            ]:
                return [
                    sum(score_feature(gram, profile) for gram in known) // len(known)
                    for profile in counts[size]
                ]
        return [0] * len(examples)

    for doc_id, text in enumerate(texts):
        totals = [sum(column) for column in zip(*map(score_word, text.split()))]
        normaliser = sum(
            math.exp((total - max(totals)) / 2**16 / math.sqrt(len(text.split())))
            for total in totals
        )
        yield doc_id, list(examples)[totals.index(max(totals))], 1 / normaliser


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2_000, 10**6], ids=["nothing", "a part", "everything"]
)
def test_word_scores_match_reference_for_any_broadcast_limit(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_text(letters, num_words):
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(1, 5))) for _ in range(num_words)
        )

    examples = {
        "one": make_text("aabcde", 300),
        "three": make_text("cdéffg", 200),
        "two": make_text("abbcfh", 250),
    }
    texts = [
        *sorted(set(" ".join(examples.values()).split())),
        *(make_text("abcdéfghxy", 1 + n % 6) for n in range(200)),
    ]
    train_df = corpora.documents(
        spark,
        corpora.with_sequential_ids(examples.values()),
        lang=pa.array(list(examples)),
    )
    fitted_profiles = fit_language_profiles(
        train_df, longest_ngram=3, broadcast_bytes=broadcast_bytes
    )
    predictions_df = identify_languages(
        corpora.documents(spark, corpora.with_sequential_ids(texts)), fitted_profiles
    )
    assert_same_rows(predictions_df, identify_languages_reference(examples, texts, 3))


def test_ties_resolve_to_first_language(spark, profiles):
    tied_df = corpora.documents(spark, [(0, "ქართული"), (1, "both")])
    unknown, shared = sorted(identify_languages(tied_df, profiles).collect())
    assert (unknown.lang_pred, unknown.score, shared.lang_pred) == ("de", 0.25, "de")
    assert shared.score == pytest.approx(0.5, abs=0.01)


def test_edge_case_rows(spark, profiles):
    rows = corpora.with_edge_case_ids(
        corpora.with_sequential_ids([*corpora.edge_case_texts(), "\u0301 € ½"])
    )
    predictions = identify_languages(
        corpora.documents(spark, rows).coalesce(1), profiles
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert (
            (row.lang_pred != "und")
            == (0 < row.score <= 1)
            == any(map(str.isalpha, text or ""))
        )


def test_long_text_is_not_truncated(spark, profiles):
    text = "the weather " * 20_000 + "die Zeitung " * 30_000
    assert (
        identify_languages(corpora.documents(spark, [(1, text)]), profiles)
        .first()
        .lang_pred
        == "de"
    )


def test_empty_tables(spark, profiles):
    empty_df = corpora.documents(spark, [], lang=pa.array([], pa.string()))
    assert identify_languages(empty_df, profiles).collect() == []
    predictions_df = identify_languages(
        corpora.documents(spark, [(1, "word")]), fit_language_profiles(empty_df)
    )
    assert predictions_df.collect() == [(1, "und", 0)]


def test_held_out_accuracy(spark, sample):
    languages = {row["doc_id"]: row["lang"] for row in corpora.read_rows(sample)}
    predictions = document_languages(spark, sample).collect()
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(languages)
    assert 0.2 < len(is_correct) / len(predictions) < 0.3
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def predict(corpus_dir, held_out_label):
        labels = [
            held_out_label if corpora.is_held_out(doc_id) else "ab"[doc_id % 2]
            for doc_id in range(40)
        ]
        texts = [corpora.generate_prose(doc_id) for doc_id in range(40)]
        corpora.write_corpus(
            corpus_dir, documents={"doc_id": range(40), "text": texts, "lang": labels}
        )
        return document_languages(spark, str(corpus_dir))

    assert_same_rows(predict(tmp_path / "one", "a"), predict(tmp_path / "other", "c"))
