"""Compute family and breakaway relationships in the member tree.

A member *covers* every position in their interval. A *head* of a member is any descendant with an equal or higher paid
rank. A head breaks away together with everyone it covers. A member's *family* consists of the descendants that none of
that member's heads cover. A member with a null rank is never a head and has no heads.

The rules apply to arbitrary intervals, nested or not, and are evaluated per child instead of per owner. A top-level
owner has most of the network as descendants, whereas a child has only a few relevant ancestors.

This optimization assumes that members lie within their own intervals. If only a few are *displaced* from them, those
are all kept as candidates. If many are, as with off-by-one numbering, they are resolved with an inequality join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from branchwork.operators.dominance import dominance_join
from branchwork.operators.intervals import (
    TILE_KEYS,
    Grid,
    decompose_into_tiles,
    split_at,
)
from branchwork.operators.ranking import assign_range_bands, max_before
from branchwork.operators.tree import IS_DISPLACED, Tree
from branchwork.sources.folders import discard, materialize

# Maximum number of displaced members to keep in their children's candidate lists. Above this, use a dominance join.
MOST_LISTED = 64

_COVER_STRUCT = "struct(owner AS id, low, high, owner_position AS position, owner_rank AS rank, owner_depth AS depth)"
_IS_IN_OWN_INTERVAL = "(a.position BETWEEN a.low AND a.high) IS TRUE"

# Whether cover b is a head of cover a.
_IS_BREAKAWAY_HEAD = (
    "b.id <> a.id AND b.rank >= a.rank AND b.position >= a.low AND b.position <= a.high"
)


def family_pairs(tree: Tree) -> DataFrame:
    """Pair each ``owner`` with each ``child`` in their family. An unranked owner's family includes all descendants."""
    unranked = tree.pairs(tree.owners.filter("owner_rank IS NULL"))
    return (
        ranked_family_pairs(tree)
        .select("owner", "child")
        .union(unranked.select("owner", "child"))
    )


def ranked_family_pairs(
    tree: Tree, with_self: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`family_pairs` of ranked owners, with the child columns in ``carry``. Each child has few pairs.

    ``with_self`` includes self-pairs for owners who cover themselves and are not covered by any of their heads.
    """
    pairs = _find_unblocked_covers(tree, carry).selectExpr(
        "a.id AS owner", "child", *carry
    )
    return pairs if with_self else pairs.filter("owner <> child")


def breakaway_heads(tree: Tree) -> DataFrame:
    """Return the owner-child pairs where the child is a head of the owner, including heads below other heads."""
    return tree.pairs().filter("rank >= owner_rank")


def topmost_heads(tree: Tree) -> DataFrame:
    """Pair each ``owner`` with each ``head`` not below another of their heads, with the ``depth_gap`` between them."""
    owners = _find_unblocked_covers(
        tree, ["depth", "rank"], up_to_rank="rank", may_block="b.id <> child"
    )
    non_self_pairs = owners.filter("a.id <> child")
    return non_self_pairs.selectExpr(
        "a.id AS owner", "child AS head", "try_subtract(depth, a.depth) AS depth_gap"
    )


def breakaway_members(tree: Tree) -> DataFrame:
    """Pair each ``owner`` with each ``child`` covered by one of their heads.

    Within the owner's interval, each child is joined together with its few candidate covers, so pairs are filtered in
    place and never shuffled. If the numbering is invalid, a head's interval can also extend beyond the owner's.
    """
    ranked_owners = tree.owners.filter("owner_rank IS NOT NULL")
    covered = tree.grid.pairs(
        ranked_owners.selectExpr("low", "high", f"{_COVER_STRUCT} AS a"),
        _collect_candidate_covers(tree),
        "child",
    )
    in_bounds_pairs = covered.filter(
        f"exists(covers, b -> {_IS_BREAKAWAY_HEAD})"
    ).selectExpr("a.id AS owner", "child")
    out_of_bounds = _find_out_of_bounds_intervals(tree, ranked_owners)
    if not (grid := Grid.fit(out_of_bounds)).intervals:
        discard(out_of_bounds)
        return in_bounds_pairs
    return in_bounds_pairs.unionByName(
        grid.pairs(out_of_bounds, tree.children, "child").select("owner", "child")
    )


def _find_out_of_bounds_intervals(tree: Tree, ranked_owners: DataFrame) -> DataFrame:
    """For each ``owner``, return the non-overlapping ranges that their heads cover outside the owner's interval.

    A non-displaced head's interval extends from within the owner's, so only the minimum and maximum bounds of such
    heads in a tile matter. This needs one row per tile and rank, and avoids generating pairs.
    """
    heads = ranked_owners.filter("low <= high").selectExpr(
        "owner_position AS position",
        "owner_rank AS rank",
        "low AS head_low",
        "high AS head_high",
        f"if({IS_DISPLACED}, owner, NULL) AS displaced",
    )
    use_dominance_join = tree.displaced > MOST_LISTED
    tiles = tree.grid.point_tiles(
        heads.filter("displaced IS NULL") if use_dominance_join else heads
    )
    tile_bounds = tiles.groupBy(*TILE_KEYS, "rank", "displaced").agg(
        expr("min(head_low) AS head_low"), expr("max(head_high) AS head_high")
    )
    intervals = _subtract_owner_intervals(
        tree.grid.gather(ranked_owners, tile_bounds).filter("rank >= owner_rank")
    )
    if use_dominance_join:
        intervals = intervals.union(
            _subtract_owner_intervals(
                _find_out_of_bounds_heads(
                    tree, ranked_owners, heads.filter("displaced IS NOT NULL")
                )
            )
        )
        with_running_max = max_before(
            assign_range_bands(intervals, ["owner"], "low"),
            ["owner"],
            "low",
            "high",
            "reached",
        )
    else:
        preceding_window = (
            Window.partitionBy("owner")
            .orderBy("low")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_running_max = intervals.withColumn(
            "reached", F.max("high").over(preceding_window)
        )
    non_redundant = with_running_max.filter("reached IS NULL OR reached < high")
    return materialize(
        non_redundant.selectExpr("owner", "greatest(low, reached + 1) AS low", "high")
    )


def _find_out_of_bounds_heads(
    tree: Tree, owners: DataFrame, heads: DataFrame
) -> DataFrame:
    """Pair each owner with their heads in ``heads`` that extend beyond the owner's interval, once per side exceeded."""
    sides = expr("explode(array(true, false))")
    return dominance_join(
        tree.grid.point_tiles(heads).withColumn("is_left", sides),
        decompose_into_tiles(owners).withColumn("is_left", sides),
        [*TILE_KEYS, "is_left"],
        {
            "if(is_left, head_low, ~head_high)": "if(is_left, low, ~high)",
            "~rank": "~owner_rank + 1L",
        },
        spread_by="owner",
    )


def _subtract_owner_intervals(heads: DataFrame) -> DataFrame:
    """Return the parts of each head's interval that fall before or after its owner's interval."""
    difference_expr = """inline(array(
        struct(head_low AS low, if(head_low < low, least(head_high, low - 1), NULL) AS high),
        struct(if(head_high > high, greatest(head_low, high + 1), NULL) AS low, head_high AS high)))"""
    return (
        heads.filter("head_low < low OR head_high > high")
        .selectExpr("owner", difference_expr)
        .filter("low <= high")
    )


def _find_unblocked_covers(
    tree: Tree,
    carry: Sequence[str],
    up_to_rank: str = "a.rank",
    may_block: str = "true",
) -> DataFrame:
    """Pair each child with each unblocked cover ``a`` whose rank is at most ``up_to_rank``.

    A cover is blocked if one of its heads ``b`` satisfies ``may_block`` and also covers the child. Every unblocked
    cover is in the child's candidate list, unless it is one of more than ``MOST_LISTED`` displaced members.
    """
    children = _collect_candidate_covers(tree, carry)
    is_eligible = f"a.rank <= {up_to_rank}"
    is_unblocked = f"{is_eligible} AND exists(covers, b -> {may_block} AND {_IS_BREAKAWAY_HEAD}) IS NOT TRUE"
    unblocked = children.selectExpr(
        "child", *carry, f"explode(filter(covers, a -> {is_unblocked})) AS a"
    )
    if tree.displaced <= MOST_LISTED:
        return unblocked

    # A displaced cover is unblocked if its interval lies between the nearest possible heads on each side of the child.
    displaced_ranks = f"array_distinct(filter(covers, a -> {is_eligible} AND NOT {_IS_IN_OWN_INTERVAL}).rank)"
    is_blocker = f"{may_block} AND b.rank >= owner_rank"
    bounded = children.selectExpr(
        "*", f"explode({displaced_ranks}) AS owner_rank"
    ).selectExpr(
        *("child", "position", "owner_rank", *carry),
        f"array_max(filter(covers, b -> {is_blocker} AND b.position <= position).position) AS floor",
        f"array_min(filter(covers, b -> {is_blocker} AND b.position >= position).position) AS ceiling",
    )
    displaced = tree.owners.filter(f"owner_rank IS NOT NULL AND {IS_DISPLACED}")
    unblocked_displaced = dominance_join(
        decompose_into_tiles(displaced).selectExpr(
            *TILE_KEYS, "owner_rank", f"{_COVER_STRUCT} AS a"
        ),
        tree.grid.point_tiles(bounded),
        [*TILE_KEYS, "owner_rank"],
        {"~a.low": "~floor", "a.high": "ceiling"},
        spread_by="child",
    )
    return unblocked.filter(_IS_IN_OWN_INTERVAL).unionByName(
        unblocked_displaced.select(unblocked.columns)
    )


def _collect_candidate_covers(tree: Tree, carry: Sequence[str] = ()) -> DataFrame:
    """For each child covered by a ranked member, collect the few candidate ``covers`` that can determine its family.

    Of the members of one rank that cover a child from one side, only the three nearest matter. The nearer ones lie
    between the child and any farther member, so they are heads of everyone that member is a head of, and also of that
    member unless it is displaced. Three are kept because two may be excluded as the owner and the child themselves.

    The lists are materialized unless they will be read only once.
    """
    use_dominance_join = tree.displaced > MOST_LISTED
    displaced_key = "bigint(owner_position IS NULL)" if use_dominance_join else "owner"
    owners = tree.owners.filter("owner_rank IS NOT NULL")
    owners = owners.selectExpr(
        "*",
        f"{_COVER_STRUCT} AS cover",
        f"if({IS_DISPLACED}, {displaced_key}, NULL) AS kept_apart",
    )
    nearest = tree.grid.first_covers(
        split_at(owners, "coalesce(owner_position, low)"),
        tree.children,
        "child",
        order=[expr("if(side > 0, ~owner_position, owner_position)"), "owner"],
        keep=3,
        per=["owner_rank", "side", "kept_apart"],
    )
    child_columns = (
        expr(f"first({column}) AS {column}") for column in ("position", *carry)
    )
    candidates = nearest.groupBy("child").agg(
        expr("collect_list(cover) AS covers"), *child_columns
    )
    return (
        candidates
        if tree.grid.is_broadcast_whole(candidates) and not use_dominance_join
        else materialize(candidates)
    )
