"""Minimum-cost repair of conversation structure using a parallel Viterbi search.

Conversations are split into chunks of turns. Each chunk initially assumes that the conversation ends right after it,
which usually holds because most conversations fit in one chunk. For the rest, fix-up passes correct the backward cost
vectors until adjacent chunks agree up to a constant (:mod:`stitching`). Each chunk's entry state is resolved the same
way. Once both are known, all chunks trace their edits in parallel (:mod:`edit_lattice`).

The passes operate on one symbol per turn. Texts stay in the JVM, and a task holds at most one chunk's texts at a time.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    lit,
    right,
    row_number,
    rtrim,
    struct,
    when,
)

from branchwork.llm.edit_lattice import (
    AFTER_USER,
    END,
    START,
    STATES,
    EditCosts,
    Lattice,
)
from branchwork.llm.stitching import BACKWARD, FORWARD, CHUNK_KEY, stitch
from branchwork.llm.tasks import BATCH_BYTES, Lookup, split, stored
from branchwork.operators.ranking import assign_range_bands, sum_before
from branchwork.sources.folders import discard

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Sort key for turns. Turns with the same role and text match on every field except the turn number.
_TURN_SORT_KEY = (
    "struct(turn, role, left(text, 64) AS opening, unhex(sha2(text, 256)) AS digest)"
)
_TURN_CONTENT_KEY = ["order.role", "order.digest"]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), chunk_turns: int = 256
) -> DataFrame:
    """Repair each conversation so that it is empty, or an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Roles are identified by their first letter. An edit keeps
    a turn, reassigns it to the expected role, deletes it, or inserts an empty turn. *Blank* turns and *duplicates* (same
    role and text as an earlier turn in the conversation) are always deleted. Any other turn is *truncated* unless it
    ends in ``.``, ``!`` or ``?``. Ties on cost are broken by the *audit*, the string of edit initials, in ASCII order.

    Returns one row per ``conv_id`` and ``chunk`` of at most ``chunk_turns`` turns. Pass the result to
    :func:`get_repaired_turns` or :func:`build_repair_report`, whose output does not depend on the chunk size.

    Turns are ordered by turn number (nulls first), then by role, the first 64 characters of the text, and its SHA-256.
    Duplicate rows count as separate turns. A null role or text is treated as a single space, and rows with a null
    ``conv_id`` form one conversation. There is no limit on text or conversation length. Extra columns are ignored, and
    empty input returns no rows.
    """
    lattice = Lattice(costs)
    rows = turns.selectExpr(
        "struct(conv_id) AS sequence",
        "bigint(turn) AS turn",
        *(
            f"coalesce(make_valid_utf8(string({name})), ' ') AS {name}"
            for name in ("role", "text")
        ),
    ).selectExpr("sequence", f"{_TURN_SORT_KEY} AS order", "text")
    long_keys = Lookup.of(
        rows.groupBy("sequence")
        .count()
        .filter(f"count > {chunk_turns:d}")
        .select("sequence")
    )
    if not long_keys.size:
        discard(long_keys.table)
        return _with_edits(_chunk_short_conversations(rows), lattice)
    short_rows, long_rows = (
        long_keys.join(rows, "sequence", how, may_be_hot=True)
        for how in ("left_anti", "left_semi")
    )
    short_chunks = _chunk_short_conversations(short_rows)
    long_chunks = _chunk_long_conversations(long_rows, lattice, chunk_turns)
    return _with_edits(short_chunks.unionByName(long_chunks), lattice)


def get_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text``, ``edit`` and ``original_turn``."""
    long_chunks = repairs.filter("NOT is_whole").withColumn(
        "sequence", struct("conv_id")
    )
    sizes = assign_range_bands(
        long_chunks.selectExpr(*CHUNK_KEY, "size(turns) AS size"), ["sequence"], "chunk"
    )
    offsets = sum_before(sizes, ["sequence"], "chunk", "size", "start").select(
        *CHUNK_KEY, "start"
    )
    with_offsets = long_chunks.join(offsets, CHUNK_KEY).drop("sequence")
    chunks = (
        repairs.filter("is_whole").withColumn("start", lit(0)).unionByName(with_offsets)
    )
    exploded = chunks.selectExpr(
        "conv_id", "start", "posexplode(turns) AS (place, repaired)"
    )
    return exploded.selectExpr("conv_id", "start + place AS turn", "repaired.*")


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return the defect counts, repair ``cost``, ``audit`` and ``repaired_sha256`` for each ``conv_id``.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count turns by their first matching
    defect, and ``illegal`` counts invalid role transitions between adjacent turns. The digest covers the repaired turns
    as ``role:text`` lines. Partial digests cannot be merged, so each conversation's chunks are hashed sequentially.
    """
    lines_expr = (
        "array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\\n')"
    )
    short_reports = repairs.filter("is_whole").selectExpr(
        "conv_id",
        *METRIC_COLUMNS,
        "audit",
        f"sha2({lines_expr}, 256) AS repaired_sha256",
    )
    long_chunks = repairs.filter("NOT is_whole").selectExpr(
        "conv_id", "chunk", *METRIC_COLUMNS, "audit", f"binary({lines_expr}) AS lines"
    )
    sorted_chunks = long_chunks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "chunk"
    )
    return short_reports.unionByName(
        sorted_chunks.mapInArrow(
            _aggregate_chunk_reports, short_reports.schema.toNullable()
        )
    )


def _chunk_short_conversations(rows: DataFrame) -> DataFrame:
    is_duplicate = (
        row_number().over(
            Window.partitionBy("sequence", *_TURN_CONTENT_KEY).orderBy("order.turn")
        )
        > 1
    )
    chunks = _group_into_chunks(
        rows.repartition("sequence").withColumns(
            {"chunk": F.expr("0L"), "is_repeat": is_duplicate}
        )
    )
    boundary_values = {"is_whole": True, "is_last": True, "state": START, "vector": END}
    null_previous_columns = {
        "previous_turn": F.expr("bigint(NULL)"),
        "previous_role": F.expr("string(NULL)"),
    }
    return chunks.withColumns(
        {
            **{name: lit(value) for name, value in boundary_values.items()},
            **null_previous_columns,
        }
    )


def _chunk_long_conversations(
    rows: DataFrame, lattice: Lattice, chunk_turns: int
) -> DataFrame:
    """Split long conversations into chunks, each with its entry ``state`` and the cost ``vector`` that follows it."""
    # Exact duplicates are interchangeable, so the input partition ID is a safe tiebreaker for splitting them up.
    banded = assign_range_bands(
        rows.selectExpr("*", "spark_partition_id() AS lane", "1L AS one"),
        ["sequence"],
        "order",
        "lane",
    )
    indexed = stored(sum_before(banded, ["sequence"], "order", "one", "place"))
    first_occurrences = indexed.groupBy("sequence", *_TURN_CONTENT_KEY).agg(
        F.min("place").alias("place"), lit(False).alias("is_repeat")
    )
    flagged = indexed.join(
        first_occurrences.select("sequence", "place", "is_repeat"),
        ["sequence", "place"],
        "left",
    )
    chunks = stored(
        _group_into_chunks(
            flagged.fillna(True, ["is_repeat"]).withColumn(
                "chunk", F.expr(f"place div {chunk_turns}")
            )
        )
    )

    def compute_entry_vector(chunk: dict, vector_id: int) -> int:
        return lattice.backward(chunk["symbols"], vector_id)[0]

    def compute_exit_state(chunk: dict, state: int) -> int:
        return int(
            lattice.trace(
                chunk["symbols"], state, chunk["vector"], is_last=False
            ).after[-1]
        )

    symbols = chunks.select(*CHUNK_KEY, "symbols")
    vectors = stitch(symbols, compute_entry_vector, len(lattice.vectors), BACKWARD)
    exit_vectors = vectors.selectExpr(*CHUNK_KEY, "entering AS vector")
    states = stitch(
        symbols.join(exit_vectors, CHUNK_KEY), compute_exit_state, len(STATES), FORWARD
    )

    last_turn_exprs = (
        f"element_at(turns.{name}, -1) AS previous_{name}" for name in ("turn", "role")
    )
    previous_turns = chunks.selectExpr(
        "sequence", "chunk + 1 AS chunk", *last_turn_exprs
    )
    non_final_chunks = chunks.selectExpr(
        "sequence", "chunk - 1 AS chunk", "false AS is_last"
    )
    boundaries = (
        states.selectExpr(*CHUNK_KEY, "entering AS state")
        .join(exit_vectors, CHUNK_KEY)
        .join(previous_turns, CHUNK_KEY, "left")
    )
    stitched = stored(
        chunks.join(
            boundaries.join(non_final_chunks, CHUNK_KEY, "left").fillna(
                True, ["is_last"]
            ),
            CHUNK_KEY,
        )
    )
    discard(banded, indexed, chunks, vectors, states)
    return stitched.withColumn("is_whole", lit(False))


def _group_into_chunks(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per chunk, with its sorted ``turns`` and their ``symbols``."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    initial_expr = (
        "if(left(order.role, 1) IN ('s', 'u', 'a'), left(order.role, 1), 'o')"
    )
    symbol_expr = f"CASE WHEN fault IS NULL THEN {initial_expr} WHEN fault = 'truncated' THEN upper({initial_expr}) ELSE 'x' END"
    turn_expr = f"struct(order.*, is_repeat, fault, {symbol_expr} AS symbol, text)"
    grouped = (
        rows.withColumn("fault", fault)
        .groupBy(*CHUNK_KEY)
        .agg(F.expr(f"sort_array(collect_list({turn_expr})) AS turns"))
    )
    return grouped.withColumn("symbols", array_join("turns.symbol", ""))


def _with_edits(chunks: DataFrame, lattice: Lattice) -> DataFrame:
    def lag_field(name: str) -> str:
        return f"if(place = 0, previous_{name}, turns[place - 1].{name})"

    def sum_over_turns(expr: str) -> str:
        return f"aggregate(transform(turns, (t, place) -> {expr}), 0L, (sum, part) -> sum + part)"

    transition_expr = f"concat(left({lag_field('role')}, 1), left(t.role, 1))"
    repaired_expr = """transform(path.kept, kept -> struct(
        coalesce(kept.role, turns[kept.place].role) AS role,
        if(kept.edit = 'I', '', turns[kept.place].text) AS text,
        kept.edit,
        if(kept.edit = 'I', NULL, turns[kept.place].turn) AS original_turn))"""
    return chunks.withColumn("path", _path(lattice)).selectExpr(
        "sequence.conv_id",
        "chunk",
        "is_whole",
        sum_over_turns(f"greatest(t.turn - {lag_field('turn')} - 1, 0)") + " AS gaps",
        *(
            f"bigint(size(filter(turns.fault, fault -> fault = '{name}'))) AS {name}"
            for name in METRIC_COLUMNS[1:4]
        ),
        sum_over_turns(f"if({transition_expr} NOT IN ('su', 'ua', 'au'), 1, 0)")
        + " AS illegal",
        "path.cost",
        "path.audit",
        f"{repaired_expr} AS turns",
    )


def _path(lattice: Lattice) -> Column:
    """Return a chunk's ``cost``, ``audit`` and ``kept`` turns, each with its edit, original index and any new role."""
    turn_type = pa.struct(
        {"edit": pa.string(), "place": pa.int32(), "role": pa.string()}
    )
    result_type = pa.struct(
        {"cost": pa.int64(), "audit": pa.string(), "kept": pa.list_(turn_type)}
    )

    def trace_chunk(*chunk: object) -> tuple:
        path = lattice.trace(*chunk)
        position = 0
        turns = []
        for edit, state in zip(path.audit, path.after):
            role = (
                None
                if edit == "K"
                else "user" if int(state) == AFTER_USER else "assistant"
            )
            if edit != "D":
                turns.append((edit, None if edit == "I" else position, role))
            position += edit != "I"
        return path.cost, path.audit, turns

    @arrow_udf(
        "cost long, audit string, kept array<struct<edit: string, place: int, role: string>>"
    )
    def trace(
        symbols: pa.Array, states: pa.Array, vector_ids: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        chunk_to_index = {}
        chunks = zip(
            *(column.to_pylist() for column in (symbols, states, vector_ids, is_last))
        )
        indices = [
            chunk_to_index.setdefault(chunk, len(chunk_to_index)) for chunk in chunks
        ]
        return pa.array(
            [trace_chunk(*chunk) for chunk in chunk_to_index], result_type
        ).take(pa.array(indices, pa.int32()))

    return trace("symbols", "state", "vector", "is_last")


def _aggregate_chunk_reports(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        sub_batch for batch in batches for sub_batch in split(batch, BATCH_BYTES)
    )
    chunks = (
        {**chunk, "id_type": sub_batch["conv_id"].type}
        for sub_batch in sub_batches
        for chunk in sub_batch.to_pylist()
    )
    for (conv_id, id_type), conv_chunks in groupby(
        chunks, itemgetter("conv_id", "id_type")
    ):
        totals, audits, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for chunk in conv_chunks:
            totals = {name: total + chunk[name] for name, total in totals.items()}
            audits.append(chunk["audit"])
            if chunk["lines"]:
                digest.update(separator + chunk["lines"])
                separator = b"\n"
        report = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], id_type),
                **{name: [value] for name, value in report.items()},
            }
        )
