"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each document is indexed under every (coordinate, value) pair of its signature. The number of posting lists in which two
documents collide estimates their similarity, and only pairs with enough collisions have their full sets compared. Lists
are merged with the prefix and skip rules of Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008): a pair with T collisions must collide outside either document's T - 1 longest lists. So only
the short lists (the prefix) generate candidates. The long ones are skipped and only probed for those candidates.
"""

from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first

from branchwork.llm.arrays import mix64, pack, segment_sums
from branchwork.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from branchwork.llm.linking import SimilarityConfig, cluster_similar_items
from branchwork.llm.postings import find_shared_posting_lists
from branchwork.llm.shingles import Shingles, minhash_seeds
from branchwork.llm.tasks import (
    Columns,
    join_annotations,
    map_batches,
    stored,
    stored_with,
)
from branchwork.llm.texts import Texts
from branchwork.sources.folders import discard

# Together these columns form a 128-bit digest of a shingle set.
_SHINGLE_SET_KEY = ["n_shingles", "first_sum", "second_sum"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    coordinates: int = 128,
    false_negative_rate: float = 1e-6,
    lane_bytes: int = 2**22,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that is its own id). Text is split on whitespace, with A to Z lowercased. Every
    match is verified on the full sets. A pair exactly at the threshold is missed with probability at most
    ``false_negative_rate``, and more similar pairs far less often. Identical sets are deduplicated before the join.

    A text with fewer than ``shingle_words`` words forms one shingle. A null, empty or blank text has no shingles and
    matches nothing. Texts are never truncated. Null and duplicate ids are handled by :func:`deduplicate_by_doc_id`,
    extra columns are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_collisions = min_required_collisions(
        coordinates, threshold, false_negative_rate
    )
    documents = deduplicate_by_doc_id(select_id_and_text(documents))
    sketch = partial(_sketch_documents, width=shingle_words, coordinates=coordinates)
    sketches, metrics = stored_with(
        map_batches(
            documents,
            sketch,
            "doc_id long, n_shingles long, first_sum long, second_sum long, keys binary",
        )
    )
    by_set = sketches.filter("n_shingles > 0").groupBy(*_SHINGLE_SET_KEY)
    distinct_sets = by_set.agg(F.min("doc_id").alias("id"), first("keys").alias("keys"))
    prefixes = find_shared_posting_lists(
        distinct_sets, metrics["rows"] * coordinates, skipped=min_collisions - 1
    )
    candidates = join_annotations(
        documents.withColumnRenamed("doc_id", "id"),
        prefixes.select("id"),
        "id",
        "left_semi",
    )
    similarity = SimilarityConfig(
        partial(_word_shingles, width=shingle_words),
        threshold,
        coordinates,
        min_collisions,
    )
    components = cluster_similar_items(
        candidates.join(prefixes, "id"), similarity, lane_bytes
    )

    duplicate_sets = stored(
        by_set.agg(F.min("doc_id").alias("id"), count("*").alias("copies")).filter(
            "copies > 1"
        )
    )
    members = sketches.join(duplicate_sets, _SHINGLE_SET_KEY, "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(id, doc_id) AS id"
    )
    clustered = members.join(components, "id", "left")
    result = stored(
        clustered.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, id) AS component_id"
        )
    )
    discard(sketches, prefixes, duplicate_sets, components)
    return result.selectExpr("*", "doc_id = component_id AS kept")


def min_required_collisions(
    coordinates: int, threshold: float, false_negative_rate: float
) -> int:
    """Return the highest collision cutoff that stays within ``false_negative_rate`` for pairs at ``threshold``."""
    probabilities = (
        comb(coordinates, matches)
        * threshold**matches
        * (1 - threshold) ** (coordinates - matches)
        for matches in range(coordinates)
    )
    min_collisions = sum(
        cdf <= false_negative_rate for cdf in accumulate(probabilities)
    )
    if not min_collisions:
        raise ValueError(
            f"{coordinates} coordinates are too few for a similarity as low as {threshold}."
        )
    return min_collisions


def _word_shingles(texts: pa.Array, width: int) -> Shingles:
    return Shingles.of(
        *Texts.of(texts).word_hashes(lambda chunk: ~chunk.is_space()), width
    ).as_sets()


def _sketch_documents(batch: pa.RecordBatch, width: int, coordinates: int) -> Columns:
    sets = _word_shingles(batch["text"], width)
    keys = mix64(sets.signatures(coordinates) + minhash_seeds(coordinates))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(sets.offsets),
        "first_sum": segment_sums(sets.hashes, sets.offsets).view(np.int64),
        "second_sum": segment_sums(mix64(sets.hashes), sets.offsets).view(np.int64),
        "keys": pack(keys, np.arange(len(batch) + 1)),
    }
