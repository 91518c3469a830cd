"""Tests for the tiled interval operators, checked against brute-force point-in-interval comparisons."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from branchwork.definitions import load_sql_definition
from branchwork.jobs import JOBS
from branchwork.operators import intervals as tiling
from branchwork.operators.family import (
    _collect_candidate_covers,
    breakaway_members,
    family_pairs,
    topmost_heads,
)
from branchwork.operators.forest import Forest
from branchwork.operators.intervals import TILE_KEYS, Grid, split_at
from branchwork.operators.tree import Tree, aggregate_downline_totals
from branchwork.sources.tables import LEDGER, MEMBERS, PERFORMANCE
from tests.networks import LONG_MAX, LONG_MIN
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_int_df,
    physical_plan,
    count_rows_per_partition,
    create_tree_df,
)

BOUNDARY_VALUES = [
    LONG_MIN,
    LONG_MIN + 1,
    -257,
    -256,
    -17,
    -16,
    -1,
    0,
    1,
    15,
    16,
    255,
    256,
    2**60,
    LONG_MAX - 1,
    LONG_MAX,
    None,
]
LONG_STRATEGY = (
    st.integers(-600, 600)
    | st.integers(LONG_MIN, LONG_MAX)
    | st.sampled_from(BOUNDARY_VALUES)
)


def assert_matches_brute_force(spark, bounds, positions):
    intervals_df = create_int_df(
        spark, [(owner, *pair) for owner, pair in enumerate(bounds)], "owner low high"
    )
    points_df = create_int_df(spark, list(enumerate(positions)), "child position")
    expected = [
        (owner, child)
        for owner, (low, high) in enumerate(bounds)
        for child, position in enumerate(positions)
        if None not in (low, high, position) and low <= position <= high
    ]
    grid = Grid.fit(intervals_df)
    assert_same_rows(
        grid.pairs(intervals_df, points_df, "child").select("owner", "child"), expected
    )
    split_df = split_at(intervals_df, "low div 2 + high div 3")
    assert_same_rows(
        grid.first_covers(split_df, points_df, "child", ["owner"], keep=999).select(
            "owner", "child"
        ),
        expected,
    )
    counts_df = (
        grid.gather(
            intervals_df, grid.point_tiles(points_df).groupBy(*TILE_KEYS).count()
        )
        .groupBy("owner")
        .sum("count")
    )
    assert_same_rows(counts_df, Counter(owner for owner, _ in expected).items())


def test_tile_boundaries_match_brute_force(either_spark):
    assert_matches_brute_force(
        either_spark,
        [(low, high) for low in BOUNDARY_VALUES for high in BOUNDARY_VALUES],
        BOUNDARY_VALUES,
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(LONG_STRATEGY, LONG_STRATEGY), min_size=40, max_size=80),
    st.lists(LONG_STRATEGY, min_size=40, max_size=80),
)
def test_random_intervals(spark, bounds, positions):
    assert_matches_brute_force(spark, bounds, positions)


def test_only_levels_with_few_tiles_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tiling, "MOST_BROADCAST_TILES", 1_000)
    bounds = [
        (0, 10**6),
        (5, 10**9),
        *((start, start + width) for start in range(200) for width in (3, 20)),
    ]
    assert_matches_brute_force(spark, bounds, [*range(250), 10**7])

    intervals_df = create_int_df(spark, bounds, "low high")
    plan = physical_plan(
        Grid.fit(intervals_df).pairs(
            intervals_df, create_int_df(spark, [(1,)], "position"), "position"
        )
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


def test_unplaced_member_pairs_avoid_partition_skew(scattering_spark):
    partition_sizes = count_rows_per_partition(
        create_tree_df(scattering_spark, 300, low=0, high=0, position=0, rank=0).pairs()
    )
    assert sum(partition_sizes) == 300 * 299
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_tree_operators_scale_linearly_on_chain(spark):
    """Materializing all five billion pairs of this tree would not finish."""
    size = 100_000
    tree = create_tree_df(
        spark, size, low="id", high=size, position="id", rank="id % 2"
    )
    assert (
        aggregate_downline_totals(tree)
        .filter(f"downline_size = {size} - clave")
        .count()
        == size
    )
    assert family_pairs(tree).selectExpr(
        "count(*)", "count_if(child = owner + 1)"
    ).first() == (size / 2, size / 2)
    assert topmost_heads(tree).count() == size - 2


def test_audits_scale_linearly_on_chain(spark, tmp_path):
    """Each member is sponsored by its child, and the root earns a commission on every member."""
    size = 100_000
    column_exprs = {
        **dict.fromkeys(
            ["clave", "armadoini", "armadonum", "armadodeep", "fuente"], "id"
        ),
        **{
            "armadofin": size,
            "brk_sponsor": "id + 1",
            "baja": 0,
            "nivel_ant": 2,
            "registro_activo": 1,
        },
        **{"destino": 1, "periodo": 202206, "codigo": "'POUT1'"},
    }
    for table in (MEMBERS, PERFORMANCE, LEDGER):
        columns = (
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
        spark.range(1, size + 1).selectExpr(*columns).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
    assert JOBS["audit_intervals"](spark, tmp_path).count() == 0
    assert (
        JOBS["crossline_recruits"](spark, tmp_path)
        .filter("common_ancestor = clave")
        .count()
        == size - 1
    )
    assert (
        JOBS["audit_generations"](spark, tmp_path)
        .filter("tree_generation = child - 1")
        .count()
        == size - 2
    )


def test_chain_pairs_avoid_partition_skew_with_broadcast_joins(spark):
    size = 3_000
    edges_df = spark.range(1, size + 1, numPartitions=1).selectExpr(
        "id AS node", "nullif(id - 1, 0) AS parent"
    )
    chain = Tree(
        create_tree_df(
            spark, size, low="id", high=size, position="id", rank=0
        ).members.coalesce(1)
    )
    for pairs_df in (chain.pairs(), Forest(edges_df).ancestors()):
        partition_sizes = count_rows_per_partition(pairs_df)
        assert sum(partition_sizes) == size * (size - 1) / 2
        assert max(partition_sizes) < sum(partition_sizes) / 2


def test_off_by_one_chain_has_bounded_candidate_lists(spark):
    size = 1_000
    tree = create_tree_df(
        spark, size, low="id + 1", high=size, position="id", rank="id % 2"
    )
    assert _collect_candidate_covers(tree).selectExpr("max(size(covers))").first()[
        0
    ] <= 3 * 2 * len(tree.grid.most_tiles)
    assert_same_rows(family_pairs(tree).filter("owner = 7"), [(7, 8), (7, 9)])


def test_breakaway_pairs_are_not_shuffled(shuffling_spark):
    tree = create_tree_df(shuffling_spark, 50, low="id", high=50, position="id", rank=0)
    plan_prefix = physical_plan(breakaway_members(tree)).partition("HashAggregate")[0]
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan_prefix)) == {"tile"}


def test_family_pairs_scale_linearly_with_unplaced_members(spark):
    size = 100_000
    tree = create_tree_df(
        spark, size, low=0, high=0, position=0, rank="if(id = 5, 9, id % 4)"
    )
    assert family_pairs(tree).groupBy("owner").count().collect() == [(5, size - 1)]


def test_sparse_coordinates_are_compressed(spark):
    size, step = 2_000, 10**12 + 7
    tree = create_tree_df(
        spark,
        size,
        f"id * {step}",
        f"(id | 3) * {step} + {step // 2}",
        f"id * {step}",
        rank=0,
    )
    assert tree.grid.most_tiles[0] < 5 * size
    expected = [
        (owner, child)
        for owner in range(1, size)
        for child in range(owner + 1, (owner | 3) + 1)
    ]
    assert_same_rows(tree.pairs().select("owner", "child"), expected)


@pytest.mark.parametrize(
    "job", ["rebuild_performance", "family_pairs", "audit_intervals", "ancestor_paths"]
)
def test_coordinate_compression_preserves_results(spark, unruly, monkeypatch, job):
    monkeypatch.setattr(Grid, "is_wasteful", True)
    assert_matches_sql(JOBS[job](spark, unruly), unruly, load_sql_definition(job))
