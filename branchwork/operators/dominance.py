"""An inequality join whose cost scales with its output, whereas Spark would compare every pair that shares a join key.

Each group's items and probes are sorted together. The items below a probe's limit then form a prefix of the group, and
can be fetched by position. For each additional inequality, that prefix is split into the blocks of a Fenwick (binary
indexed) tree, and each block is sorted as its own group. Only matching pairs are ever generated, and the remaining work
is a few sorts of about ``n log n`` rows. Sorts are range-partitioned into bands, so groups can be of any size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, struct

from branchwork.operators.frames import (
    get_broadcast_threshold,
    disable_broadcast,
    union_all,
)
from branchwork.operators.ranking import assign_range_bands, sum_before
from branchwork.operators.skew import salted_join
from branchwork.sources.folders import discard, materialize, materialize_with_metrics

# Each group's bounds are only a few numbers, so this caps the broadcast at a few tens of megabytes.
MAX_BROADCAST_GROUPS = 300_000

# A probe's positions are exploded in buckets of this size, so that no single row holds all of them.
_POSITIONS_PER_BUCKET = 4096


def dominance_join(
    items: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    upper_bounds: Mapping[str, str],
    spread_by: str,
) -> DataFrame:
    """Join each probe to the items that match its ``keys`` and are below all its limits, keeping both sides' columns.

    ``upper_bounds`` maps item expressions to the probe expressions they must be less than. Both are integers, and a
    null limit means unbounded. Keys and item values must not be null. The probe columns in ``spread_by`` break ties
    between equal limits. The two sides must not share any column names other than the keys.
    """
    payload_cols = ", ".join(name for name in items.columns if name not in keys)
    values, limits = (
        [f"bigint({term})" for term in terms]
        for terms in (upper_bounds, upper_bounds.values())
    )
    bound_cols = [f"extreme_{dimension}" for dimension in range(len(upper_bounds))]

    # Prefilter each side by the other's per-group min or max, which eliminates most rows before the sort.
    min_template = "min({0})"
    max_template = "if(every({0} IS NOT NULL), max({0}), NULL)"
    probes = _filter_by_group_bounds(
        probes,
        _aggregate_group_bounds(items, keys, min_template, values),
        keys,
        bound_cols,
        limits,
        spread_by,
    )
    items = _filter_by_group_bounds(
        items,
        _aggregate_group_bounds(probes, keys, max_template, limits),
        keys,
        values,
        bound_cols,
        payload_cols,
    )

    def pack_rows(
        df: DataFrame, terms: list[str], payload_expr: str, salt_cols: str
    ) -> DataFrame:
        group_expr = f"struct({', '.join(keys)}) AS group"
        values_expr = f"array({', '.join(terms)}) AS values"
        return df.selectExpr(
            group_expr, values_expr, payload_expr, f"hash({salt_cols}) AS spread"
        )

    packed_items = pack_rows(
        items, values, f"struct({payload_cols}) AS item", payload_cols
    )
    indexed, max_prefix = _count_preceding_items(
        union_all(
            [packed_items, pack_rows(probes, limits, "struct(*) AS probe", spread_by)]
        ),
        0,
    )
    discard(items, probes)
    for dimension in range(1, len(upper_bounds)):
        previous, (indexed, max_prefix) = indexed, _count_preceding_items(
            _explode_fenwick_blocks(indexed, max_prefix), dimension
        )
        discard(previous)

    bucket_starts = f"explode(sequence(0, place - 1, {_POSITIONS_PER_BUCKET})) AS start"
    positions = f"explode(sequence(start, least(start + {_POSITIONS_PER_BUCKET}, place) - 1)) AS place"
    # Flatten the probe struct before exploding positions, since Spark can lose a struct's fields across two explodes.
    probe_fields = (f"probe.{name} AS probe_{name}" for name in probes.columns)
    flat_probes = indexed.filter("probe IS NOT NULL").selectExpr(
        "group", "place", *probe_fields
    )
    probe_positions = flat_probes.selectExpr("*", bucket_starts).selectExpr(
        "* EXCEPT (start, place)", positions
    )
    item_positions = indexed.filter(f"probe IS NULL AND place < {max_prefix}").select(
        "group", "place", "item"
    )
    pairs = salted_join(
        probe_positions, disable_broadcast(item_positions), ["group", "place"]
    )
    return pairs.selectExpr(
        *(f"probe_{name} AS {name}" for name in probes.columns), "item.*"
    )


def _aggregate_group_bounds(
    df: DataFrame, keys: Sequence[str], agg_template: str, terms: list[str]
) -> DataFrame:
    columns = (
        expr(f"{agg_template.format(term)} AS extreme_{dimension}")
        for dimension, term in enumerate(terms)
    )
    return df.groupBy(*keys).agg(*columns)


def _filter_by_group_bounds(
    df: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    values: list[str],
    limits: list[str],
    spread_by: str,
) -> DataFrame:
    """Join rows to their group's ``bounds`` and keep those whose values are all below their limits."""
    bounds, metrics = materialize_with_metrics(bounds, groups=count("*"))
    if metrics["groups"] <= MAX_BROADCAST_GROUPS and get_broadcast_threshold(df) > 0:
        joined = df.join(broadcast(bounds), list(keys))
    else:
        joined = salted_join(
            df, disable_broadcast(bounds), keys, salt=f"hash({spread_by})"
        )
    is_within_limits = " AND ".join(
        f"({value} < {limit}) IS NOT FALSE" for value, limit in zip(values, limits)
    )
    filtered = materialize(joined.filter(is_within_limits).select(df.columns))
    discard(bounds)
    return filtered


def _count_preceding_items(df: DataFrame, dimension: int) -> tuple[DataFrame, int]:
    """Add the count of preceding items in each row's group as ``place``, and also return its maximum over the probes.

    Probes with no preceding items are dropped.
    """
    value = f"values[{dimension}]"
    sort_key = f"struct({value} IS NULL AS is_unlimited, {value} AS value, probe IS NULL AS is_item, spread) AS turn"
    banded = assign_range_bands(
        df.selectExpr("*", sort_key, "bigint(probe IS NULL) AS items"),
        ["group"],
        "turn",
    )
    counted = sum_before(banded, ["group"], "turn", "items", "place").drop(
        "turn", "items"
    )
    max_prefix = expr("max(if(probe IS NULL, 0, place))")
    indexed, metrics = materialize_with_metrics(
        counted.filter("probe IS NULL OR place > 0"), most=max_prefix
    )
    discard(banded)
    return indexed, metrics["most"] or 0


def _explode_fenwick_blocks(indexed: DataFrame, max_prefix: int) -> DataFrame:
    """Explode each probe into the Fenwick blocks that form its prefix, and each item into all blocks that contain it.

    A block is identified by its end index, and its length is the lowest set bit of that index.
    """
    is_item = "int(probe IS NULL)"
    block_end = f"if(shiftright(place, bit) % 2 <> {is_item}, shiftleft(shiftright(place, bit) + {is_item}, bit), NULL)"
    block_ends = f"filter(transform(sequence(0, {max_prefix.bit_length()}), bit -> {block_end}), end -> end <= {max_prefix})"
    blocks = indexed.selectExpr("*", f"explode({block_ends}) AS block")
    return blocks.withColumn("group", struct("group", "block")).drop("place", "block")
