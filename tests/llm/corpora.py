"""Small test corpora. All text is synthetic, including the junk text and malformed characters."""

import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SPARK_TYPES, assert_same_rows

SYLLABLES = "ka lo mi nu pe ra si to vu ze bra cli dro fen gal hir ñu öl".split()
FUNCTION_WORDS = "the of and to in".split()

# Column names that operators use internally, added to the input to test for name collisions.
CONFLICTING_COLUMN_NAMES = "id key keys row score count component kept line length size start words lang_pred n_words offset".split()

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_prose(seed, num_words=60):
    """Generate sentences that mix synthetic words with common function words."""
    rng = random.Random(seed)
    synthetic_words = generate_words(seed, num_words)
    words = [
        rng.choice(FUNCTION_WORDS) if i % 4 == 1 else word
        for i, word in enumerate(synthetic_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def edge_case_texts():
    """Return texts covering null, empty, blank, non-Latin scripts, unusual whitespace, ties and very long input."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "one",
        "123 456 !!",
        "ÉCOLE école straße   日本語のテキスト 🙂🙂 é \x00 \u0085  x",
        "a b\n\na b\r\na b\n",
        "ab" * 3_000,
        "la " * 700,
        generate_prose("tie"),
        generate_prose("tie"),
        "\n".join(generate_prose(f"long {line}", 400) for line in range(50)),
    ]


def with_sequential_ids(texts):
    return list(enumerate(texts))


def with_edge_case_ids(rows):
    """Return the rows plus an exact duplicate, a row with a null ID and a row with a conflicting ID."""
    return [
        *rows,
        rows[-2],
        (None, generate_prose("no id")),
        (rows[3][0], "zz takes the id of another"),
    ]


def deduplicate_by_id(rows):
    """Return one row per non-null ID, using the same rule as the operators that compare documents."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (row[0], (row[1] or "").encode()),
    )
    return list(dict(sorted_rows).items())


def documents(spark, rows, **extra_columns):
    """Create a DataFrame from (ID, text) pairs, adding columns whose names conflict with operator columns."""
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    conflicting_columns = {
        name: pa.array(["clash"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(
        pa.table({**columns, **conflicting_columns, **extra_columns})
    )


def lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(tokens, width):
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes, has_edge):
    """Find connected components by brute-force pairwise comparison."""
    labels = {node: node for node in nodes}
    for a in labels:
        for b in labels:
            if labels[a] < labels[b] and has_edge(a, b):
                new_label, old_label = labels[a], labels[b]
                labels.update(
                    {
                        node: new_label
                        for node, label in labels.items()
                        if label == old_label
                    }
                )
    return labels


def is_held_out(doc_id):
    """Return whether the document is held out from classifier training."""
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


def write_corpus(folder, **tables):
    folder.mkdir(exist_ok=True)
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder, table_name="documents"):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def assert_matches_corpus_sql(actual_df, folder, sql):
    """Assert that ``actual_df`` has the same types and rows as the DuckDB query, for the columns the query returns."""
    ids = [row["doc_id"] for row in read_rows(folder)]
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in ids]
        conn.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
        expected = conn.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual_df.select(expected.columns).dtypes == list(
            zip(expected.columns, expected_types)
        )
        assert_same_rows(actual_df.select(expected.columns), expected.fetchall())
