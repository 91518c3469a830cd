"""Compare line deduplication with a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from functools import partial
from unittest import mock

import pyarrow as pa

from branchwork.llm import linking
from branchwork.llm.lines import _character_shingles, deduplicate_lines
from branchwork.llm.queries import deduplicated_lines
from tests.llm import corpora
from tests.support import assert_same_rows


def brute_force(rows):
    lines = {
        (doc_id, i): line
        for doc_id, text in rows
        for i, line in enumerate((text or "").split("\n"))
    }
    nonblank_lines = {
        line_id: line for line_id, line in lines.items() if corpora.split_words(line)
    }
    shingles = {
        line_id: corpora.shingle_set(corpora.lower(line), 10)
        for line_id, line in nonblank_lines.items()
    }
    labels = corpora.find_connected_components(
        shingles,
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    for doc_id, text in rows:
        removed = [
            i
            for (source_id, i), label in labels.items()
            if source_id == doc_id and label != (source_id, i)
        ]
        retained_lines = (
            line
            for (source_id, i), line in lines.items()
            if source_id == doc_id and i not in removed
        )
        yield doc_id, "\n".join(retained_lines) if removed else text, removed


def test_removes_exact_fuzzy_and_transitive_duplicates_with_edge_case_rows(
    shuffling_spark,
):
    notice = corpora.generate_prose("notice", 50)
    base_text = corpora.generate_prose("drift", 150)
    texts = [
        *corpora.edge_case_texts(),
        *(
            f"{corpora.generate_prose(seed)}\n\n{notice} Página {seed}\nHome"
            for seed in range(12)
        ),
        *(
            f"{base_text[start : start + 600]}\n{corpora.generate_prose(start + 100)}"
            for start in range(0, 200, 25)
        ),
        f"{notice[:150]}\n{notice.upper()}\n \n ",
    ]
    rows = corpora.with_edge_case_ids(corpora.with_sequential_ids(texts))
    expected = list(brute_force(corpora.deduplicate_by_id(rows)))
    assert sum(len(removed) for *_, removed in expected) >= 2 * 11 + 7
    assert_same_rows(
        deduplicate_lines(corpora.documents(shuffling_spark, rows)), expected
    )


def templated_lines(count, words=40):
    """Generate 24-word lines from a template with four placeholders. Most are similar but below the match threshold."""
    rng = random.Random(1)
    template = corpora.generate_words("template", 24)
    fillers = corpora.generate_words("gaps", words)
    template[3::6] = ["{}"] * 4
    return [" ".join(template).format(*rng.choices(fillers, k=4)) for _ in range(count)]


def test_finds_all_duplicates_in_large_cluster_of_templated_lines(spark):
    rows = corpora.with_sequential_ids(templated_lines(400, words=12))
    expected = list(brute_force(rows))
    assert 10 < sum(len(removed) for *_, removed in expected) < 200
    assert_same_rows(
        deduplicate_lines(corpora.documents(spark, rows), lane_bytes=5_000).drop(
            "original"
        ),
        expected,
    )


def test_most_templated_line_pairs_are_pruned_before_shingle_comparison():
    lines = templated_lines(2_000)
    similarity = linking.SimilarityConfig(partial(_character_shingles, width=10), 0.8)
    task_input = pa.table(
        {"component": range(len(lines)), "text": lines, "keys": [[1]] * len(lines)}
    )
    with mock.patch.object(
        linking._Block, "similar", autospec=True, side_effect=linking._Block.similar
    ) as similar_spy:
        linking._spanning_forest(task_input, similarity)
    assert (
        sum(len(call.args[2]) for call in similar_spy.call_args_list)
        < len(lines) ** 2 / 2 / 100
    )


def test_sample_recall_against_exact_similarity_join(spark, sample):
    """Prefix filtering finds every similar pair, because similar sets share one of their rarest 20% of shingles."""
    first_line_ids = {}
    for row in sorted(corpora.read_rows(sample), key=lambda row: row["doc_id"]):
        for i, line in enumerate(row["text"].split("\n")):
            first_line_ids.setdefault(corpora.lower(line), (row["doc_id"], i))
    shingle_sets = {
        line_id: corpora.shingle_set(line, 10)
        for line, line_id in first_line_ids.items()
        if line.strip()
    }
    counts = Counter(s for shingles in shingle_sets.values() for s in shingles)
    prefix_index = defaultdict(list)
    duplicates = set()
    for line_id, shingles in shingle_sets.items():
        rarest = sorted(shingles, key=lambda shingle: (counts[shingle], shingle))[
            : len(shingles) // 5 + 1
        ]
        candidates = {
            other
            for shingle in rarest
            if counts[shingle] > 1
            for other in prefix_index[shingle]
        }
        if any(
            5 * len(shingles & shingle_sets[other])
            >= 4 * len(shingles | shingle_sets[other])
            for other in candidates
        ):
            duplicates.add(line_id)
        for shingle in rarest:
            prefix_index[shingle].append(line_id)
    removed = {
        (row.doc_id, line)
        for row in deduplicated_lines(spark, sample).collect()
        for line in row.removed_lines
    }
    assert len(duplicates) >= 20 and len(duplicates & removed) >= 0.98 * len(duplicates)


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(corpora.documents(spark, [])).collect() == []


def test_deduplicated_sample_has_no_duplicates_and_retains_most_distinct_lines(
    spark, sample
):
    def get_lines(rows):
        return [
            line for row in rows for line in row["text"].split("\n") if line.strip()
        ]

    input_rows = corpora.read_rows(sample)
    output_rows = deduplicated_lines(spark, sample).collect()
    assert len(output_rows) == len(input_rows)
    assert (
        len(get_lines(output_rows))
        == len(set(get_lines(output_rows)))
        > 0.95 * len(set(get_lines(input_rows)))
    )
    assert sum(row.n_removed for row in output_rows) == len(
        get_lines(input_rows)
    ) - len(get_lines(output_rows))
