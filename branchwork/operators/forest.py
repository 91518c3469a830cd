"""Hierarchy traversal over parent links of arbitrary depth, with cycle detection.

Uses pointer jumping: every node starts a walk along its parent links, and each iteration appends the walk of the node
it has reached. Walk lengths grow exponentially, so a chain of a million members takes at most 20 iterations. Each
iteration produces a jump table. Any distance is the sum of one jump per table, so transitive closures and path
aggregates reduce to a short chain of joins.
"""

import logging
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from branchwork.operators.frames import (
    is_broadcastable,
    get_shuffle_partitions,
    union_all,
)
from branchwork.operators.ranking import assign_range_bands, max_before, sum_before
from branchwork.operators.skew import lookup_join
from branchwork.sources.folders import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

NODES_PER_BAND = 1_000_000
PAIRS_PER_TASK = 1_000_000
MAX_JUMPS_WITHOUT_SHUFFLE = 8

# A node's targets are the node itself and its ancestors at multiples of the stride. A node whose walk finished in an
# earlier iteration is absent from the jump table and maps to itself.
_EXPLODE_JUMPS = "posexplode(coalesce(targets, array(node))) AS (strides, target)"
_JUMP_LENGTH = "strides * coalesce(stride, 0)"


class Forest:
    """A graph with at most one parent per node. ``links`` has a unique ``node`` column and its ``parent``.

    A null or unknown parent is treated as no link. ``walks`` has one row per node. If the node leads into a cycle,
    ``cycle_id`` is the smallest node on that cycle. Otherwise the walk visits ``length`` nodes, including the start
    node, and ends at the root ``last``, whose parent value is ``ahead``.
    """

    def __init__(self, links: DataFrame):
        open_walks = links.selectExpr(
            "node",
            "parent",
            "parent AS ahead",
            "parent IS NOT NULL AS is_open",
            "node AS last",
            "1L AS length",
            "node AS lowest",
            "0L AS lowest_at",
            "CAST(NULL AS bigint) AS cycle_id",
        )
        self.walks = open_walks
        self._jumps = []
        self._likely_pairs = 0
        finished_walks = []
        while True:
            extended, metrics = materialize_with_metrics(
                _extend_walks(open_walks, self.walks),
                unsettled=expr("count_if(is_open AND cycle_id IS NULL)"),
                trapped=count("cycle_id"),
                steps=expr("coalesce(sum(double(length)), 0)"),
            )
            self._likely_pairs += metrics["steps"]
            self._jumps.insert(0, extended.select("node", "targets", "stride"))
            open_walks = extended.filter("is_open").drop("targets", "stride")
            finished_walks.append(
                extended.filter("NOT is_open").drop("targets", "stride")
            )
            self.walks = union_all([open_walks, *finished_walks])
            log.info(
                "Pass %d over the links leaves %d walks open",
                len(self._jumps),
                metrics["unsettled"],
            )
            if not metrics["unsettled"]:
                break
        self._rooted = union_all(finished_walks)
        self._trapped = open_walks
        self._trapped_count = metrics["trapped"]

    def cycles(self) -> DataFrame:
        """Return each ``node`` on a cycle with its ``cycle_id``, ``cycle_length`` and ``trapped`` count.

        ``trapped`` counts the off-cycle nodes that lead into the cycle. All cyclic walks have the same length and have
        reached their cycle, so their endpoints are exactly the cycle's nodes.
        """
        endpoints = self._trapped.groupBy("cycle_id", expr("last AS node")).count()
        cycle_sizes = endpoints.groupBy("cycle_id").agg(
            expr("count(*) AS cycle_length"), expr("sum(count) - count(*) AS trapped")
        )
        return lookup_join(endpoints, cycle_sizes, ["cycle_id"]).select(
            "node", *cycle_sizes.columns
        )

    def ancestors(self, start_nodes: DataFrame | None = None) -> DataFrame:
        """Pair each ``node`` in ``start_nodes`` (default: all nodes) with every other node reachable from it.

        Returns the start node as ``child``, the ancestor as ``owner`` and the shortest path length as ``distance``.
        """

        def expand_ancestors(walks: DataFrame, condition: str = "true") -> DataFrame:
            selected_walks = (
                walks
                if start_nodes is None
                else walks.join(start_nodes, "node", "left_semi")
            )
            reached = selected_walks.selectExpr(
                "node AS child", "node", "0L AS distance"
            )
            if self._likely_pairs > PAIRS_PER_TASK:
                # The few start nodes would otherwise stay in one partition, however many pairs they expand to.
                reached = reached.repartition(get_shuffle_partitions(reached), "child")
            for jump_table in self._jumps:
                join_input = (
                    reached if is_broadcastable(jump_table) else materialize(reached)
                )
                reached = (
                    lookup_join(join_input, jump_table, ["node"], "left")
                    .selectExpr("*", _EXPLODE_JUMPS)
                    .selectExpr(
                        "child",
                        "target AS node",
                        f"distance + {_JUMP_LENGTH} AS distance",
                    )
                    .filter(condition)
                )
            return reached.filter("node <> child").selectExpr(
                "node AS owner", "child", "CAST(distance AS int)"
            )

        pairs = expand_ancestors(self._rooted)
        if self._trapped_count:
            # Cap the distance at the number of nodes on cyclic walks; beyond that, a walk only revisits nodes.
            visits = expand_ancestors(
                self._trapped, f"distance < {self._trapped_count}"
            )
            pairs = pairs.unionByName(
                visits.groupBy("owner", "child").agg(expr("min(distance) AS distance"))
            )
        return pairs

    def line_sums(self, values: DataFrame) -> DataFrame:
        """For each ``node``, sum every other column of ``values`` over the node and all its descendants.

        ``height`` is the maximum distance from any of those descendants to the node.
        """
        sum_cols = [column for column in values.columns if column != "node"]
        if not self._trapped_count:
            return self._subtree_sums(values, sum_cols)
        subtrees = materialize(
            self._subtree_sums(values, sum_cols).join(self.cycles(), "node", "left")
        )
        off_cycle = subtrees.filter("cycle_id IS NULL").select(
            "node", *sum_cols, "height"
        )
        on_cycle = subtrees.filter("cycle_id IS NOT NULL").select(
            "node", "cycle_length"
        )
        return off_cycle.unionByName(
            self._cycle_sums(values, sum_cols, on_cycle, off_cycle)
        )

    def preorder(self) -> DataFrame:
        """Assign 1-based preorder numbers to nodes that reach a root, visiting roots and siblings in ascending order.

        Returns ``node``, ``number``, subtree ``size``, ``depth`` and ``root``. A node's number is its parent's number
        plus one plus the subtree sizes of its preceding siblings, so it is computed as a sum along the path to the root.
        """
        nodes = self._rooted.selectExpr(
            "node",
            "length = 1 AS is_root",
            "if(length = 1, 0, parent) AS above",
            "length - 1 AS depth",
            "last AS root",
        )
        sizes = self._subtree_sums(
            nodes.selectExpr("node", "1L AS size"), ["size"]
        ).drop("height")
        sibling_keys = ["is_root", "above"]
        banded = assign_range_bands(nodes.join(sizes, "node"), sibling_keys, "node")
        numbers = sum_before(banded, sibling_keys, "node", "size", "elder").selectExpr(
            "node", "elder + 1 AS number"
        )
        for jump_table in reversed(self._jumps):
            targets = jump_table.selectExpr("node AS start", "explode(targets) AS node")
            self_and_targets = targets.filter("node <> start").union(
                banded.selectExpr("node AS start", "node")
            )
            path_offsets = lookup_join(self_and_targets, numbers, ["node"])
            numbers = path_offsets.groupBy(expr("start AS node")).agg(
                expr("sum(number) AS number")
            )
        return numbers.join(banded.select("node", "size", "depth", "root"), "node")

    def _subtree_sums(self, values: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Compute :meth:`line_sums` for nodes that are not on a cycle.

        Sums are partially aggregated before each shuffle, including those for nodes at the top of the hierarchy.
        """
        totals = values.selectExpr("*", "0L AS height")
        for jump_table in self._jumps:
            exploded = totals.join(jump_table, "node", "left").selectExpr(
                "*", _EXPLODE_JUMPS
            )
            subtotals = exploded.selectExpr(
                "target AS node", *sum_cols, f"height + {_JUMP_LENGTH} AS height"
            )
            totals = _merge_subtotals(subtotals, "node", sum_cols)
        return totals

    def _cycle_sums(
        self,
        values: DataFrame,
        sum_cols: Sequence[str],
        on_cycle: DataFrame,
        off_cycle: DataFrame,
    ) -> DataFrame:
        """Compute :meth:`line_sums` for cycle nodes, each reachable from the whole cycle and all its descendants.

        Heights are first measured to the cycle's smallest node, which is ``offset`` links ahead. A path that enters the
        cycle at a smaller offset than its target must wrap around past that smallest node, adding the cycle length.
        """
        branches = self._trapped.select("node", "parent").join(off_cycle, "node")
        branch_sums = branches.selectExpr(
            "parent AS node", *sum_cols, "height + 1 AS height"
        )
        entry_sums = _merge_subtotals(
            branch_sums.unionByName(values.selectExpr("*", "0L AS height")),
            "node",
            sum_cols,
        )
        cycle_nodes = materialize(
            self._trapped.selectExpr("node", "cycle_id", "lowest_at AS offset")
            .join(on_cycle, "node")
            .join(entry_sums, "node")
            .withColumns(
                {
                    "height": expr("height + offset"),
                    "band": expr(f"offset div {NODES_PER_BAND}"),
                }
            )
        )
        prefix_max = max_before(
            cycle_nodes, ["cycle_id"], "offset", "height", "passed_height"
        ).drop("height", *sum_cols)
        return lookup_join(
            prefix_max,
            _merge_subtotals(cycle_nodes, "cycle_id", sum_cols),
            ["cycle_id"],
        ).selectExpr(
            "node",
            *sum_cols,
            "greatest(height, passed_height + cycle_length) - offset AS height",
        )


def _merge_subtotals(df: DataFrame, key: str, sum_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in sum_cols), expr("max(height) AS height")
    )


def _extend_walks(open_walks: DataFrame, walks: DataFrame) -> DataFrame:
    """Extend each open walk with the walk of its next node: once, or several times if the join can be broadcast.

    ``lowest`` is the smallest node of a walk. If two consecutive segments share it, the walk has completed a cycle and
    that node is the cycle's smallest. A walk that reaches a cyclic walk inherits its ``cycle_id``. Once a walk is known
    to be cyclic, it has visited every reachable node and adds no more jumps.
    """
    segment_expr = (
        "struct(node, ahead, is_open, last, length, lowest, lowest_at, cycle_id)"
    )
    segments = walks.selectExpr("node AS meeting", segment_expr)
    segment_cols = [
        f"stretch_{i}"
        for i in range(MAX_JUMPS_WITHOUT_SHUFFLE if is_broadcastable(segments) else 2)
    ]
    joined = open_walks.selectExpr(
        "node", "parent", "length AS stride", f"{segment_expr} AS {segment_cols[0]}"
    )
    for prev_col, next_col in pairwise(segment_cols):
        with_join_key = joined.withColumn(
            "meeting", expr(f"if({prev_col}.is_open, {prev_col}.ahead, NULL)")
        )
        joined = lookup_join(
            with_join_key, segments.toDF("meeting", next_col), ["meeting"], "left"
        )

    extended = joined.selectExpr(
        "*",
        f"array_compact(array({', '.join(segment_cols)})) AS parts",
        "element_at(parts, -1) AS final",
        "int(array_position(parts.lowest, array_min(parts.lowest))) - 1 AS lowest_part",
    )
    cycle_detected = "final.lowest = try_element_at(parts, -2).lowest"
    return extended.selectExpr(
        "node",
        "parent",
        "final.ahead",
        f"{segment_cols[-1]}.is_open IS TRUE AS is_open",
        "final.last",
        "(size(parts) - 1) * stride + final.length AS length",
        "parts[lowest_part].lowest AS lowest",
        "lowest_part * stride + parts[lowest_part].lowest_at AS lowest_at",
        f"if({cycle_detected}, final.lowest, array_min(parts.cycle_id)) AS cycle_id",
        "if(parts[0].cycle_id IS NULL, parts.node, array(node)) AS targets",
        "stride",
    )
