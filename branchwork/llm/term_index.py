"""Inverted index over a fixed vocabulary, stored as one row per block of documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from branchwork.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    pack,
    run_offsets,
    segment_sums,
)
from branchwork.llm.tasks import BATCH_BYTES, Columns, map_batches, stored_with
from branchwork.llm.texts import Texts

# ``doc_ids`` and ``sizes`` have one entry per document, ``terms`` and ``lengths`` one per posting list, and
# ``documents`` (indices within the block) and ``counts`` one per posting.
_BLOCK_SCHEMA = """doc_ids binary, sizes binary, terms binary, lengths binary, documents binary, counts binary,
    n_documents long, n_terms long, frequencies array<struct<term: int, documents: int>>"""


@dataclass(frozen=True)
class TermIndex:
    """The materialized index ``blocks`` and corpus-level statistics.

    ``documents`` is the number of documents with at least one term. ``terms`` is the total number of term occurrences,
    including out-of-vocabulary terms. ``frequencies`` holds the document frequency of each vocabulary term.
    """

    blocks: DataFrame
    documents: int
    terms: int
    frequencies: np.ndarray

    @classmethod
    def build(
        cls, texts: DataFrame, vocabulary: pa.Array, block_bytes: int
    ) -> "TermIndex":
        """Index the texts without shuffling them. ``vocabulary`` is broadcast, so the caller must bound its size."""
        indexed = map_batches(
            texts,
            _index_block,
            _BLOCK_SCHEMA,
            model=vocabulary,
            batch_bytes=block_bytes,
        )
        with_block_ids = indexed.withColumn("block", monotonically_increasing_id())
        blocks, metrics = stored_with(
            with_block_ids, documents=F.sum("n_documents"), terms=F.sum("n_terms")
        )
        doc_counts = (
            blocks.selectExpr("inline(frequencies)")
            .groupBy("term")
            .sum("documents")
            .toArrow()
        )
        frequencies = np.zeros(len(vocabulary), np.int64)
        frequencies[doc_counts[0].to_numpy()] = doc_counts[1].to_numpy()
        return cls(blocks, metrics["documents"], metrics["terms"], frequencies)


def extract_terms(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return all terms as binary values, along with per-text offsets."""
    return _tokenize_texts(Texts.of(column))


def _tokenize_texts(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    term_mask = texts.is_alphanumeric()
    spans = texts.runs(term_mask)
    return (
        pack(
            texts.lower().data[term_mask], lengths_to_offsets(spans.ends - spans.starts)
        ),
        spans.offsets,
    )


def _index_block(batch: pa.RecordBatch, vocabulary: pa.Array) -> Columns:
    doc_lengths, posting_keys, counts = np.zeros(len(batch), np.int32), [], []
    for first_doc, chunk in Texts.of(batch["text"]).pieces(
        2 * BATCH_BYTES + 16 * len(vocabulary), Texts.is_alphanumeric
    ):
        tokens, offsets = _tokenize_texts(chunk)
        doc_lengths[first_doc : first_doc + len(offsets) - 1] += np.diff(offsets)
        term_ids = (
            pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        )
        sorted_keys = np.sort(
            (term_ids * len(batch) + first_doc + owners(offsets))[term_ids >= 0]
        )
        key_offsets = run_offsets(sorted_keys)
        posting_keys.append(sorted_keys[key_offsets[:-1]])
        counts.append(np.diff(key_offsets))

    order = np.argsort(posting_keys := np.concatenate(posting_keys), kind="stable")
    key_offsets = run_offsets(posting_keys[order])
    term_ids, doc_indices = (
        part.astype(np.int32)
        for part in np.divmod(posting_keys[order[key_offsets[:-1]]], len(batch))
    )
    list_offsets = run_offsets(term_ids)
    distinct_terms = term_ids[list_offsets[:-1]]
    list_lengths = np.diff(list_offsets).astype(np.int32)
    return {
        "doc_ids": pack(batch["doc_id"].to_numpy()),
        "sizes": pack(doc_lengths),
        "terms": pack(distinct_terms),
        "lengths": pack(list_lengths),
        "documents": pack(doc_indices),
        "counts": pack(
            segment_sums(np.concatenate(counts)[order], key_offsets).astype(np.int32)
        ),
        "n_documents": [np.count_nonzero(doc_lengths)],
        "n_terms": [doc_lengths.sum()],
        "frequencies": to_list_array(
            pa.StructArray.from_arrays(
                [distinct_terms, list_lengths], ["term", "documents"]
            ),
            [0, len(distinct_terms)],
        ),
    }
