"""Distributed union-find for the connected components of graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from branchwork.llm.arrays import factorize
from branchwork.llm.tasks import Columns, map_batches, stored, stored_with
from branchwork.operators.skew import lookup_join
from branchwork.sources.folders import discard

LINKS_PER_TASK = 500_000
COMPONENTS_SCHEMA = "id long, component long"


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``id`` with its ``component``, the smallest id reachable from it. Component roots are omitted.

    ``links`` is an edge list with two id columns. Each iteration runs union-find within every partition, then uses a
    join to redirect each edge to its target's parent (pointer jumping). The edge count never grows, the iteration
    count is logarithmic in the longest path, and no component has to fit in one task, whatever its size. Once the row
    count shows that the forest fits in a single task, it is finished there.
    """
    forest_df, edge_metrics = stored_with(links.toDF("id", "component"))
    while edge_metrics["rows"] > links_per_task:
        combined_df = map_batches(
            forest_df, _union_find, COMPONENTS_SCHEMA, batch_bytes=2**24
        )
        partitioned_df = combined_df.repartition(
            -(-edge_metrics["rows"] // links_per_task), "id"
        )
        merged_df, edge_metrics = stored_with(
            partitioned_df.mapInArrow(_union_find_partition, COMPONENTS_SCHEMA)
        )
        parents_df, parent_metrics = stored_with(
            merged_df.groupBy("id").agg(F.min("component")).toDF("component", "above")
        )
        joined_df, join_metrics = stored_with(
            lookup_join(merged_df, parents_df, ["component"], "left"),
            moved=count("above"),
        )
        discard(forest_df, parents_df)
        if not join_metrics["moved"] and parent_metrics["rows"] == edge_metrics["rows"]:
            discard(joined_df)
            return merged_df
        forest_df = stored(
            joined_df.select("id", coalesce("above", "component").alias("component"))
        )
        discard(merged_df, joined_df)
    components_df = stored(
        forest_df.coalesce(1).mapInArrow(_union_find_partition, COMPONENTS_SCHEMA)
    )
    discard(forest_df)
    return components_df


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield pa.record_batch(dict(_union_find(pa.Table.from_batches(batches))))


def _union_find(links: pa.RecordBatch | pa.Table) -> Columns:
    """Run vectorised union-find: attach larger root ids to smaller ones and compress paths until convergence."""
    endpoints = np.concatenate([links["id"].to_numpy(), links["component"].to_numpy()])
    unique_positions, codes = factorize(endpoints)
    ids, (left, right) = endpoints[unique_positions], np.split(codes, 2)
    parents = np.arange(len(ids))
    while (roots_differ := parents[left] != parents[right]).any():
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    is_non_root = ids != ids[parents]
    return {"id": ids[is_non_root], "component": ids[parents[is_non_root]]}
