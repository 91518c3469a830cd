"""A k-nearest-neighbours classifier for document quality.

Texts are encoded as TF-IDF vectors of words and word shapes, since quality depends on style as much as on content.
Latent semantic analysis (LSA), fitted on the labelled examples, reduces their dimensionality. The example vectors are
broadcast, and every document is compared with all of them by exact cosine similarity, computed in blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from branchwork.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    valid_window_mask,
    owners,
    pack,
    unpack,
    window_hashes,
)
from branchwork.llm.corpus import select_id_and_text
from branchwork.llm.tasks import Columns, map_batches
from branchwork.llm.texts import Texts

# Character classes for word shape features. Lowercase letters and other scripts fall into class 0.
_CHAR_CLASSES = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(
            class_id * (chr(byte) in chars)
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        )
        for byte in range(256)
    ]
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1

# Term index layout: word shapes (from a word's first byte and last two bytes), one shape for consecutive duplicate
# words (_STUTTER), one for repeated n-grams (_ECHO), and then the word hash buckets.
_STUTTER, _ECHO, _FIRST_WORD = range(_NUM_CHAR_CLASSES**3, _NUM_CHAR_CLASSES**3 + 3)
NUM_TERMS = 768
_REPEAT_WINDOW_WORDS = 4

_PRODUCTS_PER_BLOCK = 2**20


@dataclass(frozen=True)
class KnnModel:
    """The ``projection`` from terms to latent dimensions, and the unit ``vectors`` and ``labels`` of the examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalise_rows(term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, num_neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.ones(len(vectors))
        scores = np.full(len(vectors), self.labels.mean())
        kth = len(self.labels) - min(num_neighbours, len(self.labels))
        block_size = max(1, _PRODUCTS_PER_BLOCK // len(self.labels))
        for start in range(0, len(vectors), block_size):
            similarities = vectors[start : start + block_size] @ self.vectors.T
            thresholds = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth],
                np.finfo(np.float32).tiny,
            )
            flat_indices = np.flatnonzero(similarities >= thresholds[:, None])
            (row_indices, example_indices), weights = (
                np.divmod(flat_indices, len(self.labels)),
                similarities.ravel()[flat_indices],
            )
            total_weight = np.bincount(row_indices, weights, len(similarities))
            positive_weight = np.bincount(
                row_indices, weights * self.labels[example_indices], len(similarities)
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores


def fit_knn_model(
    documents: DataFrame,
    labels: DataFrame,
    most_examples: int = 10_000,
    dimensions: int = 48,
) -> KnnModel:
    """Fit the model on the documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``most_examples`` are sampled by ID hash, which bounds the data collected and broadcast. Null IDs and other
    label values are ignored. Duplicate IDs are resolved by taking the minimum label and the lexicographically greatest
    text.
    """
    documents = select_id_and_text(documents)
    valid_labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(label) AS label"
    ).filter("label IN (0, 1)")
    matched_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(documents, "doc_id", "left_semi")
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        most_examples
    )
    training_df = (
        documents.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    examples = (
        map_batches(
            training_df, _featurize_examples, "doc_id long, label double, terms binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )

    tf = unpack(examples["terms"], np.float32)[0].reshape(-1, NUM_TERMS)
    idf = (1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))).astype(
        np.float32
    )
    tfidf = _normalise_rows(tf * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, -dimensions:]
    return KnnModel(
        projection, _normalise_rows(tf @ projection), examples["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame, knn_model: KnnModel, num_neighbours: int = 7
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1: the weighted fraction of its neighbours with label 1.

    Examples tied with the k-th neighbour also vote. Null, empty or blank text scores 0. Any other text with no similar
    example scores the mean label of all examples, or 1 if there are none. Texts are not truncated. Rows are scored
    independently, so duplicate rows and null IDs are preserved. Extra columns are ignored, and empty input produces an
    empty result.
    """

    def score_batch(batch: pa.RecordBatch, model: KnnModel) -> Columns:
        has_words = pc.match_substring_regex(
            batch["text"], r"[^\x20\x09-\x0D]"
        ).to_numpy(zero_copy_only=False)
        return {
            "doc_id": batch["doc_id"],
            "score": model.vote(model.embed(batch["text"]), num_neighbours) * has_words,
        }

    return map_batches(
        select_id_and_text(documents),
        score_batch,
        "doc_id long, score double",
        model=knn_model,
    )


def term_weights(column: pa.Array) -> np.ndarray:
    """Return the square roots of the term counts, one row per text. Each word counts towards its bucket and shape."""
    texts = Texts.of(column)
    words = texts.lower().words()
    hashes = words.hashes()
    row_indices = owners(words.offsets)
    shapes = np.zeros(len(hashes), np.int64)
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes * _NUM_CHAR_CLASSES + _CHAR_CLASS_BY_BYTE[texts.data[position]]

    ngram_starts = np.flatnonzero(
        valid_window_mask(words.offsets, _REPEAT_WINDOW_WORDS)
    )
    _, ngram_ids = factorize(
        window_hashes(hashes, _REPEAT_WINDOW_WORDS)[ngram_starts]
        + row_indices[ngram_starts].view(np.uint64) * GOLDEN_RATIO_64
    )
    shapes[ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]] = _ECHO
    shapes[1:][
        (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    ] = _STUTTER

    buckets = _FIRST_WORD + (hashes % (NUM_TERMS - _FIRST_WORD)).view(np.int64)
    counts = np.bincount(
        np.concatenate(
            [row_indices * NUM_TERMS + shapes, row_indices * NUM_TERMS + buckets]
        ),
        minlength=len(column) * NUM_TERMS,
    )
    return np.sqrt(counts.reshape(-1, NUM_TERMS), dtype=np.float32)


def _featurize_examples(batch: pa.RecordBatch) -> Columns:
    terms = pack(term_weights(batch["text"]), np.arange(len(batch) + 1))
    return {"doc_id": batch["doc_id"], "label": batch["label"], "terms": terms}


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place, leaving all-zero rows unchanged."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
        :, None
    ]
    return vectors
