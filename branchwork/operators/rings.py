"""Cycle detection in directed graphs: strongly connected components (SCCs) of two or more nodes."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from branchwork.operators.frames import union_all
from branchwork.operators.skew import lookup_join
from branchwork.sources.folders import discard, materialize, materialize_with_metrics

log = logging.getLogger(__name__)

EDGES_PER_TASK = 100_000

# Keep trimming as long as each pass retains at most this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.8


def find_strongly_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``graph`` and ``node`` in an SCC, with the SCC's smallest node as ``ring_id`` and its ``ring_size``.

    ``edges`` has the non-null integer columns ``graph``, ``tail`` and ``head``, and may contain duplicates.

    Two steps reduce the graphs without breaking any SCC. Trimming drops source and sink nodes, which removes most of
    a tree-like graph. When trimming stalls, the remainder is partitioned by forward and backward reachability, which
    also resolves some SCCs regardless of their size. Once no partition has more than ``edges_per_task`` edges, each
    is searched independently.
    """
    non_loop_edges = edges.filter("tail <> head").selectExpr(
        "CAST(graph AS bigint)", "tail", "head"
    )
    remaining_edges = trimmed = materialize(
        non_loop_edges.distinct().selectExpr("*", "0L AS part")
    )
    components, previous_edge_count = [], float("inf")
    for seed in count():
        remaining_edges, metrics = _trim_edges(remaining_edges)
        discard(trimmed)
        trimmed = remaining_edges
        log.info("%d arrows may still lie on a ring", metrics["arrows"])
        if (
            metrics["arrows"] <= edges_per_task
            or _max_partition_size(remaining_edges) <= edges_per_task
        ):
            break
        if metrics["arrows"] > TRIM_RATIO_THRESHOLD * previous_edge_count:
            resolved, remaining_edges = _split_by_reachability(remaining_edges, seed)
            components.append(resolved)
        previous_edge_count = metrics["arrows"]
    return union_all([_find_local_components(remaining_edges), *components])


def _max_partition_size(edges: DataFrame) -> int:
    return edges.groupBy("graph", "part").count().agg(F.max("count")).first()[0]


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    endpoints = edges.selectExpr(
        "graph", "stack(2, tail, true, head, false) AS (node, leaves)"
    )
    internal_nodes = materialize(
        endpoints.groupBy("graph", "node")
        .agg(expr("bool_or(leaves) AND bool_or(NOT leaves) AS passes"))
        .filter("passes")
        .drop("passes")
    )
    outgoing_edges = lookup_join(
        edges, internal_nodes.toDF("graph", "tail"), ["graph", "tail"], "left_semi"
    )
    heads = internal_nodes.toDF("graph", "head")
    internal_edges = lookup_join(
        outgoing_edges, heads, ["graph", "head"], "left_semi", hot_in=edges
    )
    trimmed = materialize_with_metrics(internal_edges, arrows=F.count("*"))
    discard(internal_nodes)
    return trimmed


def _split_by_reachability(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs resolved by one random node ordering, and the edges that may still belong to another SCC.

    All nodes of an SCC share a forward label (the first node they reach) and a backward label (the first node that
    reaches them). If the two are equal, that node belongs to the SCC and identifies it completely.
    """
    labels = materialize(
        _propagate_min_labels(edges, seed)
        .groupBy("graph", "node")
        .agg(
            expr(
                "struct(max(if(forward, mark, NULL)) AS ahead, max(if(forward, NULL, mark)) AS behind) AS marks"
            )
        )
    )
    members = labels.filter("marks.ahead = marks.behind").selectExpr(
        "graph", "node", "marks.ahead AS pivot"
    )
    sizes = members.groupBy("graph", "pivot").agg(
        expr("min(node) AS ring_id"), expr("count(*) AS ring_size")
    )
    resolved = lookup_join(
        members, sizes.filter("ring_size > 1"), ["graph", "pivot"]
    ).drop("pivot")

    unresolved = labels.filter("marks.ahead <> marks.behind")
    with_tail_labels = lookup_join(
        edges, unresolved.toDF("graph", "tail", "marks"), ["graph", "tail"]
    )
    head_labels = unresolved.toDF("graph", "head", "head_marks")
    labeled = lookup_join(
        with_tail_labels, head_labels, ["graph", "head"], hot_in=edges
    )
    return resolved, labeled.filter("marks = head_marks").selectExpr(
        "graph", "xxhash64(marks) AS part", "tail", "head"
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node, per direction, with the reachable node that has the smallest hash (``mark``).

    Each node receives labels from its neighbours and from the node its current label points to. This pointer jumping
    makes the number of iterations logarithmic in the path length.
    """
    keys = ["graph", "forward"]
    links = edges.selectExpr(
        "graph",
        "stack(2, true, tail, head, false, head, tail) AS (forward, node, target)",
    )
    labels = (
        links.selectExpr(*keys, "explode(array(node, target)) AS node")
        .distinct()
        .selectExpr("*", "node AS mark")
    )
    checkpoints = []
    while True:
        pointers = links.unionByName(
            labels.filter("mark <> node").withColumnRenamed("mark", "target")
        )
        candidates = lookup_join(
            pointers, labels.withColumnRenamed("node", "target"), [*keys, "target"]
        )
        updated = (
            union_all([candidates, labels.selectExpr("*", "mark AS old_mark")])
            .groupBy(*keys, "node")
            .agg(
                expr(f"min_by(mark, xxhash64({seed}, mark)) AS mark"),
                expr("max(old_mark) AS old_mark"),
            )
        )
        updated, metrics = materialize_with_metrics(
            updated, changed=expr("count_if(mark <> old_mark)")
        )
        discard(*checkpoints)
        labels = updated.drop("old_mark")
        checkpoints = [updated]
        if not metrics["changed"]:
            return labels


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Find the SCCs of each small partition with Kosaraju's algorithm: a DFS, then another on the reversed graph.

    The UDF is nested so that it is serialized with the task and executors don't need this package installed.
    """

    def find_components(partition):
        import pyarrow as pa

        successors, predecessors = {}, {}
        for tail, head in zip(
            partition["tail"].to_pylist(), partition["head"].to_pylist()
        ):
            successors.setdefault(tail, []).append(head)
            predecessors.setdefault(head, []).append(tail)

        def traverse_postorder(start, neighbours, seen):
            stack = [] if start in seen else [start]
            seen.add(start)
            while stack:
                if not neighbours.get(stack[-1]):
                    yield stack.pop()
                elif (node := neighbours[stack[-1]].pop()) not in seen:
                    seen.add(node)
                    stack.append(node)

        visited, assigned = set(), set()
        postorder = [
            node
            for start in successors
            for node in traverse_postorder(start, successors, visited)
        ]
        columns = {"node": [], "ring_id": [], "ring_size": []}
        for start in reversed(postorder):
            if (
                len(
                    component := list(traverse_postorder(start, predecessors, assigned))
                )
                > 1
            ):
                columns["node"] += component
                columns["ring_id"] += [min(component)] * len(component)
                columns["ring_size"] += [len(component)] * len(component)
        columns["graph"] = [partition["graph"][0].as_py()] * len(columns["node"])
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    schema = "graph bigint, node bigint, ring_id bigint, ring_size bigint"
    return edges.groupBy("graph", "part").applyInArrow(find_components, schema)
