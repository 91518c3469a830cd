"""Entry points that run each corpus operator with production settings, given a Spark session and an input folder.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``conversations`` (conv_id, turn, role, text) and ``pages`` (page_id, url, html). Jobs that train a
model hold out one fold of the documents, so their output can also be used for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, size

from branchwork.llm.conversations import repair_conversations, get_repaired_turns
from branchwork.llm.corpus import in_fold, read_corpus_table, get_tokenizer_path
from branchwork.llm.decontamination import find_contamination
from branchwork.llm.encoding import tokenize_into_pieces
from branchwork.llm.extraction import extract_main_text
from branchwork.llm.language import identify_languages, fit_language_profiles
from branchwork.llm.lines import deduplicate_lines
from branchwork.llm.near_duplicates import find_near_duplicates
from branchwork.llm.neighbours import KnnModel, fit_knn_model, score_quality
from branchwork.llm.packing import pack_pieces
from branchwork.llm.passages import remove_repeated_passages
from branchwork.llm.pitman_yor import score_texts
from branchwork.llm.rules import score_with_rules
from branchwork.llm.search import search
from branchwork.llm.word_pieces import count_tokens, read_vocabulary

TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"
MIN_QUALITY = 0.7

# (held-out fold index, number of folds)
CLASSIFIER_FOLD = (2, 4)
LANGUAGE_MODEL_FOLD = (0, 10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(read_corpus_table(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit language profiles on 75% of the documents and predict the language of every document."""
    documents = read_corpus_table(spark, folder)
    is_held_out = in_fold(*CLASSIFIER_FOLD)
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on 90% of the documents and compute the log probability of every document."""
    is_held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    scores = score_texts(read_corpus_table(spark, folder), ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier corpus lines removed."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, folder))
    return deduplicated.select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def fit_quality_classifier(spark: SparkSession, folder: str) -> KnnModel:
    """Fit the k-NN quality classifier on the labels outside the held-out fold."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*CLASSIFIER_FOLD)
    )
    return fit_knn_model(
        read_corpus_table(spark, folder),
        labels.selectExpr("doc_id", "quality AS label"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document using the quality labels of its nearest neighbours."""
    scores = score_quality(
        read_corpus_table(spark, folder), fit_quality_classifier(spark, folder)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*CLASSIFIER_FOLD).alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack tokenized documents into training sequences and return each piece with a checksum of its token IDs."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, folder), get_tokenizer_path(TRAINING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items it matches."""
    contamination = find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents as kept if their rule-based quality is at least 0.5 and they are not too short or repetitive."""
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return score_with_rules(read_corpus_table(spark, folder)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
        array_join("objections", ",").alias("objections"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    return count_tokens(
        read_corpus_table(spark, folder),
        read_vocabulary(get_tokenizer_path(WORD_PIECE_VOCABULARY)),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in long repeated passages, with a hash of the remaining text."""
    return remove_repeated_passages(read_corpus_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    return search(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def sound_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all conversation turns after applying the minimum-cost edits that make roles alternate."""
    return get_repaired_turns(
        repair_conversations(read_corpus_table(spark, folder, "conversations"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, using wrappers inferred from pages on the same host."""
    return extract_main_text(read_corpus_table(spark, folder, "pages"))
