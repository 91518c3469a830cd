"""Point-in-interval range joins and aggregations, implemented as equi-joins.

Spark plans ``position BETWEEN low AND high`` as a nested loop join. Fixed-width buckets don't help here, because
positions can have arbitrarily large gaps. Instead, the position range is tiled at several levels: a tile of level ``k``
is an aligned range of ``16 ** k`` positions. A point belongs to one tile per level, and any 64-bit interval decomposes
into at most 30 tiles per level. Intervals and points are then joined on ``(level, tile)``.

Pre-aggregating per tile yields per-interval totals and each point's nearest intervals without enumerating the pairs,
so the cost doesn't grow with nesting depth. Intervals are not required to nest. Intervals have the inclusive bounds
``low`` and ``high``, and points have ``position``; nulls and inverted bounds match nothing. Points in a skewed tile are
salted by the ``spread_by`` columns, which must distinguish them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from branchwork.operators.frames import (
    get_broadcast_threshold,
    disable_broadcast,
    get_shuffle_partitions,
    union_all,
)
from branchwork.operators.ranking import top_n_per_group, assign_range_bands
from branchwork.operators.skew import salted_join

MAX_TILE_LEVEL = 15
MAX_TILES_PER_LEVEL = 30
TILES_PER_INTERVAL_THRESHOLD = 25

# Split intervals need at most three times as many tiles, which is still only a few tens of megabytes.
MOST_BROADCAST_TILES = 300_000

# Above this many pairs, repartition the points so the join isn't limited to the few tasks that scan them.
PAIRS_PER_TASK = 1_000_000

# Spark sorts fastest on the first key, so the highest-cardinality column goes first.
TILE_KEYS = ("tile", "level")

# The highest level whose tiles are no wider than the interval.
_TOP_LEVEL = (
    f"coalesce(length(hex(try_add(try_subtract(high, low), 1))) - 1, {MAX_TILE_LEVEL})"
)


@dataclass(frozen=True)
class Grid:
    """Tile levels and statistics for a set of intervals, also valid for any subset or sub-intervals of them.

    ``intervals`` is the interval count, and ``most_tiles[k]`` is an upper bound on their tile count at level ``k`` and
    above. ``likely_pairs`` estimates the maximum join size against the same number of points at distinct positions.
    ``marked`` counts the intervals that satisfy the ``is_marked`` predicate passed to :meth:`fit`.
    """

    intervals: int
    most_tiles: tuple[int, ...]
    likely_pairs: int
    marked: int

    @classmethod
    def fit(cls, intervals: DataFrame, is_marked: str = "false") -> "Grid":
        """Build a grid by counting intervals by width in a single pass, collecting one row per level."""
        extra_tiles = f"least(shiftright(try_subtract(high, low), 4 * level), {MAX_TILES_PER_LEVEL - 1})"
        level_stats = (
            intervals.filter("low <= high")
            .selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL})) AS level")
            .groupBy("level")
            .agg(
                F.count("*"),
                expr(f"sum(1 + {extra_tiles})"),
                expr(f"count_if({is_marked})"),
            )
        )
        levels, counts, tile_counts, marked_counts = zip(
            *sorted(level_stats.collect() or [(0, 0, 0, 0)])
        )
        max_points = [0, *(min(16 ** (level + 1), counts[0]) for level in levels)]
        estimated_pairs = sum(
            count * (max_points[level + 1] - max_points[level])
            for level, count in enumerate(counts)
        )
        return cls(
            counts[0],
            tuple(sum(tile_counts[level:]) for level in levels),
            estimated_pairs,
            marked_counts[0],
        )

    @property
    def is_wasteful(self) -> bool:
        """Whether gaps between positions inflate the tile count far beyond the typical three or so per interval."""
        has_gaps = 16 ** self._levels[-1] > self.intervals
        return has_gaps and self.most_tiles[0] > max(
            MOST_BROADCAST_TILES, TILES_PER_INTERVAL_THRESHOLD * self.intervals
        )

    def is_broadcast_whole(self, points: DataFrame) -> bool:
        """Check whether all tile levels can be broadcast, so a join scans the points once without a shuffle."""
        return self._can_broadcast(points, from_level=0)

    def pairs(
        self,
        intervals: DataFrame,
        points: DataFrame,
        spread_by: str,
        allow_broadcast: bool = True,
    ) -> DataFrame:
        """Join each interval to the points it contains, returning each pair once.

        Filtering is much cheaper than shuffling, so each interval uses at most 17 tiles of a single even level. These
        may extend past its bounds, which are checked in the join. Pass ``allow_broadcast=False`` if there may be more
        intervals than the grid was fitted to.
        """
        levels = sorted(
            {min(level + level % 2, MAX_TILE_LEVEL) for level in self._levels}
        )
        tiles = (
            intervals.filter("low <= high")
            .selectExpr(
                "*", f"least(({_TOP_LEVEL} + 1) & ~1, {MAX_TILE_LEVEL}) AS level"
            )
            .selectExpr(
                "*",
                "explode(sequence(shiftright(low, 4 * level), shiftright(high, 4 * level))) AS tile",
            )
        )
        broadcast_levels = [
            level
            for level in levels
            if allow_broadcast
            and self._can_broadcast(tiles, from_level=max(level - 1, 0))
        ]
        if broadcast_levels and self.likely_pairs > PAIRS_PER_TASK:
            points = points.repartition(
                get_shuffle_partitions(points), expr(f"hash({spread_by})")
            )
        return (
            self._meet(tiles, points, spread_by, levels, broadcast_levels)
            .filter("position BETWEEN low AND high")
            .drop(*TILE_KEYS)
        )

    def first_covers(
        self,
        intervals: DataFrame,
        points: DataFrame,
        spread_by: str,
        order: Sequence[Column | str],
        keep: int,
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Join each point to a subset of its enclosing intervals: at least the top ``keep`` in each ``per`` group."""
        tiles = top_n_per_group(
            decompose_into_tiles(intervals), [*TILE_KEYS, *per], order, keep
        )
        broadcast_levels = [
            level
            for level in self._levels
            if self._can_broadcast(tiles, from_level=level)
        ]
        return self._meet(
            tiles, points, spread_by, self._levels, broadcast_levels
        ).drop(*TILE_KEYS, "place")

    def covers_up_to(
        self,
        intervals: DataFrame,
        points: DataFrame,
        spread_by: str,
        running_agg: Callable[..., DataFrame],
        value: str,
    ) -> DataFrame:
        """Return one row per point and level, with a partial aggregate of ``value`` in ``covered``.

        Aggregates the enclosing intervals whose ``key`` is at most the point's. ``running_agg`` is ``sum_before`` or
        ``max_before``. Each tile is sorted by key and scanned once, so no interval-point pairs are generated.
        """
        tiles = decompose_into_tiles(intervals).selectExpr(
            *TILE_KEYS, value, "struct(key, false AS is_point, 0 AS lane) AS turn"
        )
        sort_key = f"struct(key, true AS is_point, hash({spread_by}) AS lane) AS turn"
        query_points = self.point_tiles(points).selectExpr("*", sort_key)
        aggregated = running_agg(
            assign_range_bands(union_all([tiles, query_points]), TILE_KEYS, "turn"),
            TILE_KEYS,
            "turn",
            value,
            "covered",
        )
        return aggregated.filter("turn.is_point").select(*points.columns, "covered")

    def point_tiles(self, points: DataFrame) -> DataFrame:
        """Explode points to one row per level. Aggregate the result by ``TILE_KEYS``, then pass it to :meth:`gather`."""
        return _explode_point_tiles(points, self._levels)

    def gather(
        self, intervals: DataFrame, tile_aggregates: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Join each interval to the aggregates of its tiles, which cover each of its points exactly once."""
        tiles = decompose_into_tiles(intervals)
        if self._can_broadcast(tiles, from_level=0):
            return tile_aggregates.join(broadcast(tiles), [*TILE_KEYS, *on])
        return salted_join(tiles, disable_broadcast(tile_aggregates), [*TILE_KEYS, *on])

    @property
    def _levels(self) -> range:
        return range(len(self.most_tiles))

    def _can_broadcast(self, tiles: DataFrame, from_level: int) -> bool:
        return (
            self.most_tiles[from_level] <= MOST_BROADCAST_TILES
            and get_broadcast_threshold(tiles) > 0
        )

    def _meet(
        self,
        tiles: DataFrame,
        points: DataFrame,
        spread_by: str,
        levels: Sequence[int],
        broadcast_levels: Sequence[int],
    ) -> DataFrame:
        """Join tiles to their points.

        A high-level tile can contain every point, but there are few such tiles. Tiles in ``broadcast_levels``, whose
        count is known to be small, are therefore broadcast, and points are shuffled only for the remaining levels.
        """
        joined_dfs = []
        if broadcast_levels:
            broadcast_tiles = broadcast(
                tiles.filter(f"level >= {min(broadcast_levels)}")
            )
            joined_dfs.append(
                _explode_point_tiles(points, broadcast_levels).join(
                    broadcast_tiles, list(TILE_KEYS)
                )
            )
        if shuffle_levels := [
            level for level in levels if level not in broadcast_levels
        ]:
            shuffle_tiles = disable_broadcast(
                tiles.filter(f"level <= {max(shuffle_levels)}")
            )
            joined_dfs.append(
                salted_join(
                    _explode_point_tiles(points, shuffle_levels),
                    shuffle_tiles,
                    TILE_KEYS,
                    salt=f"hash({spread_by})",
                )
            )
        return union_all(joined_dfs)


def split_at(intervals: DataFrame, pivot: str) -> DataFrame:
    """Split each interval into parts before, at and after ``pivot`` (``side`` -1, 0 and 1). Parts may be empty."""
    split_expr = f"""inline(array(
        struct(-1 AS side, low, if({pivot} > low, least(high, {pivot} - 1), NULL) AS high),
        struct(0 AS side, greatest(low, {pivot}) AS low, least(high, {pivot}) AS high),
        struct(1 AS side, if({pivot} < high, greatest(low, {pivot} + 1), NULL) AS low, high)))"""
    return intervals.filter("low <= high").selectExpr(
        "* EXCEPT (low, high)", split_expr
    )


def decompose_into_tiles(intervals: DataFrame) -> DataFrame:
    """Decompose each interval into the largest tiles that cover it exactly.

    At each level, ``first_tile`` through ``last_tile`` are fully contained in the interval. Tiles that form a complete
    tile of the next level are handled there, leaving only a run at either end.
    """
    left_run = "if((first_tile & 15) = 0, array(), sequence(first_tile, least(last_tile, first_tile | 15)))"
    no_right_run = "(last_tile & 15) = 15 OR (last_tile & ~15) < first_tile"
    right_run = f"if({no_right_run}, array(), sequence(last_tile & ~15, last_tile))"
    offset_mask = "(shiftleft(1L, 4 * level) - 1)"
    return (
        intervals.filter("low <= high")
        .selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL})) AS level")
        .selectExpr(
            "*",
            f"shiftright(low, 4 * level) + if((low & {offset_mask}) = 0, 0, 1) AS first_tile",
            f"shiftright(high, 4 * level) - if((~high & {offset_mask}) = 0, 0, 1) AS last_tile",
        )
        .filter("first_tile <= last_tile")
        .selectExpr(
            "* EXCEPT (first_tile, last_tile)",
            f"explode(concat({left_run}, {right_run})) AS tile",
        )
    )


def _explode_point_tiles(points: DataFrame, levels: Sequence[int]) -> DataFrame:
    return (
        points.filter("position IS NOT NULL")
        .selectExpr("*", f"explode(array({', '.join(map(str, levels))})) AS level")
        .selectExpr("*", "shiftright(position, 4 * level) AS tile")
    )
