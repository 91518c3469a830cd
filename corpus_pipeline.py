"""Turn raw documents into packed training sequences: filter by quality, deduplicate, decontaminate and pack.

Each stage takes a session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
Every stage but the last preserves its input columns, including extra columns of any name. All stages drop rows with a
null ID and resolve duplicate IDs by keeping the row whose text sorts last. Text is never truncated, null text is
treated as an empty string, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from branchwork.llm.corpus import (
    all_columns,
    deduplicate_by_doc_id,
    read_corpus_table,
    get_tokenizer_path,
)
from branchwork.llm.decontamination import find_contamination
from branchwork.llm.encoding import tokenize_into_pieces
from branchwork.llm.lines import deduplicate_lines
from branchwork.llm.near_duplicates import find_near_duplicates
from branchwork.llm.neighbours import score_quality
from branchwork.llm.packing import pack_pieces
from branchwork.llm.queries import (
    MIN_QUALITY,
    TRAINING_TOKENIZER,
    fit_quality_classifier,
)
from branchwork.llm.tasks import join_annotations, session_setting, stored
from branchwork.operators.frames import disable_broadcast
from branchwork.sources.folders import discard, detach_from_scope, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Executors hold several off-heap copies of each Arrow batch sent to Python. Spark's default limit is 64 MB.
_ARROW_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "5m")


def _with_small_arrow_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with session_setting(spark, *_ARROW_BATCH_SETTING):
            return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_arrow_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    docs = deduplicate_by_doc_id(docs)
    return _drop_rejected(
        docs,
        score_quality(docs, fit_quality_classifier(spark, sf_dir)).filter(
            col("score") < MIN_QUALITY
        ),
    )


@_with_small_arrow_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and update ``n_chars``. Drop documents that lose every word."""
    is_unchanged = size("removed_lines") == 0
    cleaned_df = deduplicate_lines(docs).filter(is_unchanged | col("text").rlike(r"\S"))
    row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("original.n_chars")).otherwise(new_length)
        )
    return cleaned_df.select(row.alias("row")).select("row.*")


@_with_small_arrow_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Texts without words never match.

    Line deduplication removes everything a near-duplicate shares with its original, so the remainder no longer matches.
    The remaining documents are therefore clustered again on their full original text from ``sf_dir``.
    """
    docs = deduplicate_by_doc_id(docs)
    duplicates_df = find_near_duplicates(docs).filter("NOT kept")
    restored_df = stored(
        _restore_original_documents(
            _drop_rejected(docs, duplicates_df), read_corpus_table(spark, sf_dir)
        )
    )
    restored_duplicates_df = find_near_duplicates(restored_df).filter("NOT kept")
    discard(restored_df)
    return _drop_rejected(docs, duplicates_df.union(restored_duplicates_df))


@_with_small_arrow_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    docs = deduplicate_by_doc_id(docs)
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _drop_rejected(docs, contamination_df.filter("size(hit_words) > 0"))


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a training sequence."""
    pieces_df = tokenize_into_pieces(
        deduplicate_by_doc_id(docs), get_tokenizer_path(TRAINING_TOKENIZER)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope():
            input_df, docs = docs, detach_from_scope(stored(stage(spark, docs, sf_dir)))
        discard(input_df)
    return docs


def _restore_original_documents(docs: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return the corpus documents that match a row of ``docs`` by ID and contain that row's first non-empty line."""
    first_lines_df = docs.selectExpr(
        "doc_id", r"xxhash64(regexp_extract(text, r'([^\n]+)')) AS first_line"
    )
    joined_df = deduplicate_by_doc_id(corpus_df.select("doc_id", "text")).join(
        disable_broadcast(first_lines_df), "doc_id"
    )
    return joined_df.filter(
        r"exists(split(text, '\n'), line -> xxhash64(line) = first_line)"
    ).drop("first_line")


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return join_annotations(
        docs, rejected_df.select("doc_id"), "doc_id", "left_anti"
    ).select(*all_columns(docs))
