"""Tests for families and breakaways with invalid numbering: correctness, and near-linear scaling on long chains."""

import random

import pytest

from branchwork.operators import family, skew
from branchwork.operators.dominance import dominance_join
from branchwork.operators.family import breakaway_members, family_pairs, topmost_heads
from branchwork.operators.tree import Tree
from branchwork.session import run_in_parallel
from tests.networks import LONG_MAX, LONG_MIN
from tests.support import assert_same_rows, create_int_df, create_tree_df

CHAIN_LENGTH = 100_000


def generate_edge_case_members(seed, count=150):
    """Generate members with short, overlapping intervals, plus a few with extreme bounds.

    About half of the intervals do not contain the member's own position.
    """
    rng = random.Random(seed)

    def make_member(member_id):
        low = rng.randint(-100, 100)
        high = low + rng.choice([-1, 0, 1, 3, 8, 20, 45])
        position = rng.choice(
            [
                low,
                rng.randint(low, max(low, high)),
                low - rng.randint(1, 30),
                high + 1,
                None,
            ]
        )
        return member_id, low, high, position, rng.choice([None, 0, 1, 1, 2, 3, 4])

    boundary_cases = [
        (-1, LONG_MIN, 0, 1, 5),
        (-2, 0, LONG_MAX, LONG_MIN, 5),
        (-3, LONG_MAX, LONG_MAX, LONG_MAX, 0),
    ]
    return [*map(make_member, range(count)), *boundary_cases]


def brute_force_family_relations(members):
    """Compute family pairs, breakaway pairs and topmost heads by comparing all pairs of members."""
    covered = {
        a[0]: {b[0] for b in members if b[3] is not None and a[1] <= b[3] <= a[2]}
        for a in members
    }
    ranks = {member[0]: member[4] for member in members}
    families, breakaways, topmost = [], [], []
    for owner, downline in covered.items():
        heads = {
            b
            for b in downline - {owner}
            if None not in (ranks[b], ranks[owner]) and ranks[b] >= ranks[owner]
        }
        breakaway_ids = set().union(*(covered[head] for head in heads))
        families += [(owner, child) for child in downline - breakaway_ids - {owner}]
        breakaways += [(owner, child) for child in breakaway_ids]
        topmost += [
            (owner, head)
            for head in heads
            if not any(head in covered[other] for other in heads - {head})
        ]
    return families, breakaways, topmost


@pytest.mark.parametrize("most_listed", [0, 1_000], ids=["swept", "listed"])
def test_invalid_numbering_matches_brute_force(spark, monkeypatch, most_listed):
    monkeypatch.setattr(family, "MOST_LISTED", most_listed)
    members = generate_edge_case_members(seed=most_listed)
    members_df = create_int_df(
        spark, members, "clave armadoini armadofin armadonum nivel_ant"
    )
    tree = Tree(
        members_df.selectExpr("*", "0 AS armadodeep", "0 AS nivel", "0 AS vta_personal")
    )
    results = run_in_parallel(
        spark,
        lambda: family_pairs(tree).collect(),
        lambda: breakaway_members(tree).collect(),
        lambda: topmost_heads(tree).drop("depth_gap").collect(),
    )
    for actual, expected in zip(results, brute_force_family_relations(members)):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "numbering",
    [("id + 1", CHAIN_LENGTH, "id"), (-CHAIN_LENGTH, "-id - 1", "-id")],
    ids=["before the interval", "after the interval"],
)
def test_off_by_one_chain_scales_linearly(spark, numbering):
    """Materializing all five billion ancestor-descendant pairs of this chain would not finish."""
    tree = create_tree_df(spark, CHAIN_LENGTH, *numbering, rank="id % 2")
    gaps_df = family_pairs(tree).selectExpr(
        "owner % 2 AS rank", "child - owner AS gap", "owner"
    )
    counts_df = gaps_df.groupBy("rank", "gap").agg({"owner": "count"})
    assert_same_rows(
        counts_df,
        [
            (0, 1, CHAIN_LENGTH // 2 - 1),
            (1, 1, CHAIN_LENGTH // 2),
            (1, 2, CHAIN_LENGTH // 2 - 1),
        ],
    )


def test_displaced_members_excluded_by_either_head_avoid_join_explosion(spark):
    """Two heads cover all children. All but one of the displaced members have one of the heads in their interval."""
    owner_count = CHAIN_LENGTH // 2
    is_child = f"id > {CHAIN_LENGTH // 2} + 2"
    is_head = f"id > {CHAIN_LENGTH // 2}"
    low = f"CASE WHEN {is_child} THEN id WHEN {is_head} OR id % 2 = 0 THEN 0 ELSE 1 END"
    high = f"CASE WHEN {is_child} THEN id WHEN {is_head} OR id % 2 = 1 AND id > 1 THEN {CHAIN_LENGTH} + 1 ELSE {CHAIN_LENGTH} END"
    position = f"CASE WHEN {is_child} THEN id WHEN {is_head} THEN id % 2 * ({CHAIN_LENGTH} + 1) ELSE -id END"
    tree = create_tree_df(
        spark, CHAIN_LENGTH, low, high, position, rank=f"if({is_child}, 0, 1)"
    )
    assert_same_rows(
        family_pairs(tree).groupBy("owner").count(),
        [(1, CHAIN_LENGTH - owner_count - 2)],
    )


@pytest.mark.parametrize("low", ["id", "id + 1"], ids=["in place", "off by one"])
def test_finds_out_of_bounds_intervals_in_long_chain_without_materializing_pairs(
    spark, low
):
    """Only the tenth member's interval is out of bounds: it extends past those of its nine ancestors."""
    tree = create_tree_df(
        spark, CHAIN_LENGTH, low, f"{CHAIN_LENGTH} + if(id = 10, 5, 0)", "id", rank=0
    )
    assert_same_rows(
        family._find_out_of_bounds_intervals(tree, tree.owners),
        [(owner, CHAIN_LENGTH + 1, CHAIN_LENGTH + 5) for owner in range(1, 10)],
    )


def test_sweep_handles_out_of_bounds_heads_without_hot_keys(spark, monkeypatch):
    """In a large network, numbering errors are distributed so evenly that their join is not salted."""
    monkeypatch.setattr(family, "MOST_LISTED", 0)
    monkeypatch.setattr(skew, "MOST_HOT_KEYS", 1)
    members = [
        (1, 10, 20, 10, 1),
        (2, 18, 30, 12, 1),
        (3, 25, 25, 25, 0),
        (4, 2, 5, 13, 2),
        (5, 3, 3, 3, 0),
    ]
    members_df = create_int_df(
        spark, members, "clave armadoini armadofin armadonum nivel_ant"
    )
    tree = Tree(
        members_df.selectExpr("*", "0 AS armadodeep", "0 AS nivel", "0 AS vta_personal")
    )
    assert_same_rows(breakaway_members(tree), [(1, 3), (1, 5)])


def test_valid_tree_needs_no_intermediate_files(spark):
    tree = create_tree_df(spark, 50, low="id", high=50, position="id", rank="id % 3")
    assert family_pairs(tree).inputFiles() == breakaway_members(tree).inputFiles() == []


@pytest.mark.parametrize("dimensions", [1, 3])
def test_dominance_join_matches_brute_force(scattering_spark, dimensions):
    rng = random.Random(dimensions)
    items = [
        (row_id, rng.randint(0, 2), *rng.choices(range(12), k=3))
        for row_id in range(200)
    ]
    probes = [
        (row_id, rng.randint(0, 3), *rng.choices([None, *range(12)], k=3))
        for row_id in range(200)
    ]
    expected = [
        (probe[0], item[0])
        for probe in probes
        for item in items
        if probe[1] == item[1]
        and all(
            limit is None or x < limit
            for x, limit in zip(item[2:][:dimensions], probe[2:])
        )
    ]
    join_inputs = create_int_df(
        scattering_spark, items, "found kind x y z"
    ), create_int_df(scattering_spark, probes, "asker kind a b c")
    pairs_df = dominance_join(
        *join_inputs, ["kind"], dict(zip("xyz"[:dimensions], "abc")), spread_by="asker"
    )
    assert_same_rows(pairs_df.select("asker", "found"), expected)
