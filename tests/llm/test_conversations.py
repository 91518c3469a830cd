"""Tests for conversation repair. All conversations are synthetic."""

import random
from itertools import product
from unittest import mock

import pyarrow as pa
import pytest

from branchwork.llm import stitching
from branchwork.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from branchwork.llm.edit_lattice import END, START, EditCosts, Lattice
from branchwork.llm.queries import sound_conversations
from tests.llm import conversation_model as model
from tests.llm import corpora
from tests.support import assert_same_rows

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def table(spark, conversations):
    rows = [
        dict(zip(SCHEMA.names, (conv_id, *turn)))
        for conv_id, turns in conversations.items()
        for turn in turns
    ]
    random.Random(0).shuffle(rows)
    conflicting_columns = (
        "sequence",
        "chunk",
        "order",
        "turns",
        "cost",
        "audit",
        "count",
        "lane",
        "state",
    )
    turns_df = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))
    return turns_df.selectExpr(
        "*", *(f"'clash' AS {name}" for name in conflicting_columns)
    )


def generate_random_turns(seed, length):
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\x0b",
        *(f"Line {n}{end}" for n in range(length) for end in (".", "? \n", "", "é")),
    ]
    turn_numbers = [None, *range(2 * length)]
    return [
        (rng.choice(turn_numbers), rng.choice(ROLES), rng.choice(texts))
        for _ in range(length)
    ]


def assert_repairs_match_reference(spark, conversations, costs=EditCosts(), **options):
    repairs_df = repair_conversations(table(spark, conversations), costs, **options)
    expected = {
        conv_id: model.repair(turns, costs) for conv_id, turns in conversations.items()
    }
    assert_same_rows(
        build_repair_report(repairs_df),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    expected_turns = [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]
    assert_same_rows(
        get_repaired_turns(repairs_df).select("conv_id", "turn", "role", "text"),
        expected_turns,
    )
    return repairs_df


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1, truncated=0)]
)
def test_min_cost_and_audit_match_reference_for_all_short_conversations(costs):
    lattice = Lattice(costs)
    for symbols in (
        symbols for length in range(5) for symbols in product("suaoSUAx", repeat=length)
    ):
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        ]
        expected = model.find_min_cost_repair(
            [(0, symbol.lower(), "") for symbol in symbols], faults, costs
        )
        path = lattice.trace("".join(symbols), START, END, is_last=True)
        assert (path.cost, path.audit) == expected[:2]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (2, "user", "Hello."),
        (5, "user", "So?"),
    ]
    repairs_df = repair_conversations(table(spark, {7: turns}))
    assert_same_rows(
        build_repair_report(repairs_df).drop("repaired_sha256"),
        [(7, 2, 0, 1, 0, 3, 10, "KKDIKR")],
    )
    assert [
        tuple(row)[1:]
        for row in get_repaired_turns(repairs_df).orderBy("turn").collect()
    ] == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi!", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", "Hello.", "K", 2),
        (4, "assistant", "So?", "R", 5),
    ]


@pytest.mark.parametrize("chunk_turns", [4, 256])
def test_edge_case_repairs_are_independent_of_chunk_size(shuffling_spark, chunk_turns):
    conversations = {
        seed: generate_random_turns(seed, 1 + seed % 23) for seed in range(60)
    }
    long_text = corpora.generate_prose("long", 40_000)
    conversations[None] = generate_random_turns("no id", 9)
    conversations[100] = [(3, "user", "Again.")] * 11
    conversations[101] = [
        (0, "user", long_text + "a."),
        (0, "user", long_text + "b."),
        (1, "assistant", long_text),
    ]
    conversations[102] = [(None, None, None)] * 2
    assert_repairs_match_reference(
        shuffling_spark, conversations, chunk_turns=chunk_turns
    )


def test_converging_chunks_need_only_fix_up_passes(spark):
    rng = random.Random(5)
    turns = [
        (turn, ("user", "assistant")[turn % 2], f"Line {turn}.")
        for turn in range(600)
        if rng.random() > 0.05
    ]
    with mock.patch.object(stitching, "_compose", side_effect=AssertionError):
        repairs_df = assert_repairs_match_reference(
            spark, {1: turns, 2: turns[:7]}, chunk_turns=15
        )
    assert repairs_df.selectExpr("max(length(replace(audit, 'I')))").first()[0] == 15


def test_non_converging_chunks_have_bounded_pass_count(spark):
    user_only_turns = [(turn, "user", f"Line {turn}.") for turn in range(95)]
    blank_turns = [
        (0, "user", "Anyone?"),
        *((turn, "user", "") for turn in range(1, 90)),
        (90, "assistant", "Yes."),
    ]
    with mock.patch.object(
        stitching, "stored_with", wraps=stitching.stored_with
    ) as stored_with_spy:
        assert_repairs_match_reference(
            spark, {1: user_only_turns, 2: blank_turns}, chunk_turns=3
        )
    assert stored_with_spy.call_count <= 16


def test_empty_input_returns_no_rows(spark):
    repairs_df = repair_conversations(table(spark, {}))
    assert (
        build_repair_report(repairs_df).count()
        == get_repaired_turns(repairs_df).count()
        == 0
    )


def test_repaired_sample_has_valid_role_order(spark, sample):
    df = sound_conversations(spark, sample).selectExpr(
        "conv_id", "struct(turn, left(role, 1) AS initial) AS turn"
    )
    initials_df = (
        df.groupBy("conv_id").agg({"turn": "collect_list"}).toDF("conv_id", "turns")
    )
    is_valid_df = initials_df.selectExpr(
        "array_join(sort_array(turns).initial, '') RLIKE '^s?(ua)+$'"
    ).distinct()
    assert_same_rows(is_valid_df, [(True,)])
