"""Nested-set queries on the placement tree, ignoring breakaways.

A member *covers* everyone whose position (``armadonum``) lies in the member's interval (``armadoini`` to
``armadofin``). Those covered, excluding the member, are the member's *descendants*. Upline links are not used, so
members missing from a version don't disconnect the tree.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from branchwork.functions.members import is_active, is_leader
from branchwork.functions.money import total
from branchwork.operators.frames import union_all
from branchwork.operators.intervals import TILE_KEYS, Grid, split_at
from branchwork.operators.ranking import top_n_per_group, assign_range_bands, sum_before
from branchwork.operators.skew import lookup_join
from branchwork.sources.folders import detach_from_scope, materialize

NUMBERING = ("armadoini", "armadofin", "armadonum")

# Whether an owner's own position is missing or outside their interval.
IS_DISPLACED = "(owner_position BETWEEN low AND high) IS NOT TRUE"

DEPTH_GAP = "try_subtract(depth, owner_depth)"

# Sorts the members that cover a position from innermost to outermost. Unlike negation, ~ can't overflow.
PROXIMITY_ORDER = "struct(~low AS low, high, owner)"


class Tree:
    """Interval and point views of the members of one nested-set numbering, given with performance table column names.

    ``owners`` has each member as an interval and ``children`` each member as a point. Ranks are paid ranks. A sparse
    numbering is compressed first, so positions and bounds keep their order but not always their values.
    """

    def __init__(self, members: DataFrame):
        self.grid = _fit_grid(members)
        if self.grid.is_wasteful:
            members = detach_from_scope(materialize(_compress_coordinates(members)))
            self.grid = _fit_grid(members)
        self.members = members
        self.owners = members.selectExpr(
            "clave AS owner",
            "armadoini AS low",
            "armadofin AS high",
            "armadonum AS owner_position",
            "armadodeep AS owner_depth",
            "nivel_ant AS owner_rank",
        )
        self.children = members.selectExpr(
            "clave AS child",
            "armadonum AS position",
            "armadodeep AS depth",
            "nivel_ant AS rank",
            "nivel AS current_rank",
            "vta_personal AS sales",
        )

    @property
    def displaced(self) -> int:
        """The number of members whose interval doesn't contain their own position."""
        return self.grid.marked

    @property
    def leaders(self) -> DataFrame:
        return self.owners.filter(is_leader("owner_rank"))

    def pairs(
        self, owners: DataFrame | None = None, include_self: bool = False
    ) -> DataFrame:
        """Return the ancestor-descendant pairs for ``owners`` (default: all members)."""
        pairs = self.grid.pairs(
            self.owners if owners is None else owners, self.children, "child"
        )
        return pairs if include_self else pairs.filter("owner <> child")


def aggregate_downline_totals(tree: Tree, carry: Sequence[str] = ()) -> DataFrame:
    """Compute downline size, active members, leaders, sales and depth per ``clave``, keeping the ``carry`` columns.

    An owner's own position is split into a separate tile, and single-position tiles are aggregated per depth. Exactly
    one summary row then includes the owner, who can be excluded from every aggregate, even the maximum depth.
    """
    member_metrics = tree.members.selectExpr(
        "clave",
        "armadoini AS low",
        "armadofin AS high",
        "armadonum AS position",
        "armadodeep AS depth",
        f"if({is_active('vta_personal')}, 1, 0) AS active",
        f"if({is_leader('nivel')}, 1, 0) AS leader",
        "coalesce(vta_personal, 0) AS sales",
    )
    summaries = (
        tree.grid.point_tiles(member_metrics)
        .groupBy(*TILE_KEYS, expr("if(level = 0, depth, NULL) AS single_depth"))
        .agg(
            expr("count(*) AS tile_members"),
            expr("sum(active) AS tile_active"),
            expr("sum(leader) AS tile_leaders"),
            expr("sum(sales) AS tile_sales"),
            expr("max(depth) AS tile_depth"),
        )
    )
    joined = tree.grid.gather(
        split_at(member_metrics, "coalesce(position, low)"), summaries
    ).selectExpr(
        "*", "if(level = 0 AND tile = position AND single_depth <=> depth, 1, 0) AS own"
    )
    return (
        union_all([joined, tree.members.select("clave", *carry)])
        .groupBy("clave")
        .agg(
            expr("coalesce(sum(tile_members - own), 0) AS downline_size"),
            expr("coalesce(sum(tile_active - own * active), 0) AS active_members"),
            expr("coalesce(sum(tile_leaders - own * leader), 0) AS leaders"),
            total("tile_sales - if(own = 1, sales, 0)").alias("downline_sales"),
            expr(
                "try_subtract(max(if(tile_members > own, tile_depth, NULL)), max(depth)) AS levels_deep"
            ),
            *(F.max(column).alias(column) for column in carry),
        )
    )


def sum_over_descendants(
    tree: Tree, owners: DataFrame, values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``values`` over each owner's descendants, grouped by ``owner`` and the ``by`` columns.

    ``values`` has one row per ``child`` and value of ``by``; its other columns are summed.
    """
    sums = {name: name for name in values.columns if name not in ("child", *by)}
    points = values.join(tree.children.select("child", "position"), "child")
    summaries = (
        tree.grid.point_tiles(points)
        .groupBy(*TILE_KEYS, *by)
        .agg(*_sum_expressions(sums))
    )
    owner_values = values.join(
        owners.filter("owner_position BETWEEN low AND high"), expr("child = owner")
    )
    negated = owner_values.selectExpr(
        "owner", *by, *(f"-{name} AS {name}" for name in sums)
    )
    return (
        union_all([tree.grid.gather(owners, summaries), negated])
        .groupBy("owner", *by)
        .agg(*_sum_expressions(sums))
    )


def sum_over_intervals(
    grid: Grid, intervals: DataFrame, points: DataFrame, sums: Mapping[str, str]
) -> DataFrame:
    """Compute the named sums over the points in the interval of each ``owner``, omitting owners without points."""
    summaries = (
        grid.point_tiles(points).groupBy(*TILE_KEYS).agg(*_sum_expressions(sums))
    )
    return (
        grid.gather(intervals, summaries)
        .groupBy("owner")
        .agg(*_sum_expressions({name: name for name in sums}))
    )


def subtotals_by_level(
    grid: Grid,
    intervals: DataFrame,
    points: DataFrame,
    sums: Mapping[str, str],
    depth_gaps: range,
) -> DataFrame:
    """Return partial sums over each owner's interval, to be totalled per ``owner`` and ``depth_gap`` in ``depth_gaps``.

    Depths are bucketed into layers of ``len(depth_gaps)`` levels, and the layer is part of the join key. Each owner
    then joins to at most two layers, regardless of subtree depth.
    """

    def layer_expr(depth: str) -> str:
        return f"floor(({depth}) / {len(depth_gaps)})"

    layers = f"sequence({layer_expr(f'owner_depth + {depth_gaps[0]}L')}, {layer_expr(f'owner_depth + {depth_gaps[-1]}L')})"
    summaries = (
        grid.point_tiles(points)
        .groupBy(*TILE_KEYS, "depth")
        .agg(*_sum_expressions(sums))
    )
    joined = grid.gather(
        intervals.selectExpr("*", f"explode({layers}) AS layer"),
        summaries.selectExpr("*", f"{layer_expr('depth')} AS layer"),
        on=["layer"],
    )
    subtotals = joined.selectExpr("owner", f"{DEPTH_GAP} AS depth_gap", *sums)
    return subtotals.filter(f"depth_gap BETWEEN {depth_gaps[0]} AND {depth_gaps[-1]}")


def best_sellers(tree: Tree, owners: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` sellers below each owner, by ``place``. Tiles keep ``n + 1``, since one may be the owner."""
    sort_order = [desc("sales"), "child"]
    candidates = top_n_per_group(
        tree.grid.point_tiles(tree.children.filter("sales > 0")),
        TILE_KEYS,
        sort_order,
        n + 1,
    )
    return top_n_per_group(
        tree.grid.gather(owners, candidates).filter("owner <> child"),
        ["owner"],
        sort_order,
        n,
    )


def find_nearest_ancestor_candidates(tree: Tree, per: Sequence[str] = ()) -> DataFrame:
    """Return a few ancestors per child, including the one with the lowest ``nearness`` for each value of ``per``.

    Tiles keep two owners, since one of them may be the child.
    """
    owners = tree.owners.selectExpr("*", f"{PROXIMITY_ORDER} AS nearness")
    innermost_first = [desc("low"), "high", "owner"]
    candidates = tree.grid.first_covers(
        owners, tree.children, "child", innermost_first, keep=2, per=per
    )
    return candidates.filter("owner <> child")


def _fit_grid(members: DataFrame) -> Grid:
    intervals = members.selectExpr(
        "armadoini AS low", "armadofin AS high", "armadonum AS owner_position"
    )
    return Grid.fit(intervals, is_marked=IS_DISPLACED)


def _compress_coordinates(members: DataFrame) -> DataFrame:
    """Replace every position and bound with its zero-based dense rank, preserving their relative order."""
    coords = members.selectExpr(
        "clave", f"posexplode(array({', '.join(NUMBERING)})) AS (role, number)"
    ).dropna()
    numbers = assign_range_bands(
        coords.select("number").distinct().selectExpr("*", "1L AS one"), [], "number"
    )
    ordinals = sum_before(numbers, [], "number", "one", "ordinal")
    pivot_exprs = (
        expr(f"max(if(role = {role}, ordinal, NULL)) AS {name}")
        for role, name in enumerate(NUMBERING)
    )
    renumbered = (
        lookup_join(coords, ordinals, ["number"]).groupBy("clave").agg(*pivot_exprs)
    )
    return members.drop(*NUMBERING).join(renumbered, "clave", "left")


def _sum_expressions(sums: Mapping[str, str]) -> list[Column]:
    return [expr(f"sum({value}) AS {name}") for name, value in sums.items()]
