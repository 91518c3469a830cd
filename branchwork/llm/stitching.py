"""Parallelize a sequential computation over the chunks of long sequences using speculation and fix-up passes.

Based on Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming Through Rank Convergence" (2014). Each
chunk starts from a guessed input state. Most chunks converge to the same output regardless of their input, so their
results are correct anyway. A fix-up pass propagates each output to the next chunk and reruns only mispredicted chunks.

A run of non-converging chunks would need one pass per chunk. Once a pass fails to halve the pending chunks, each chunk
is instead evaluated for every possible input state, and the transition tables are composed with a parallel prefix scan.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from branchwork.llm.tasks import Columns, map_batches, stored, stored_with
from branchwork.sources.folders import discard

CHUNK_KEY = ["sequence", "chunk"]

FORWARD, BACKWARD = 1, -1

# Maps a chunk's row and input state to its output state.
ChunkRunner = Callable[[dict, int], int]


def stitch(
    chunks: DataFrame, run: ChunkRunner, values: int, direction: int
) -> DataFrame:
    """Return each ``sequence`` and ``chunk`` with its input state ``entering``, a value in ``range(values)``.

    Chunks must be numbered consecutively within a sequence. The first chunk in the given ``direction`` has input
    state 0, which is also the initial guess for all other chunks.
    """
    initial_states = chunks.selectExpr(
        *CHUNK_KEY, "0 AS entering", "int(NULL) AS leaving"
    )
    states, num_pending = _propagate_chunk_states(
        chunks, initial_states, run, direction
    )
    is_converging = True
    while num_pending and is_converging:
        prev_states = states
        prev_num_pending = num_pending
        states, num_pending = _propagate_chunk_states(
            chunks, prev_states, run, direction
        )
        is_converging = 2 * num_pending <= prev_num_pending
        discard(prev_states)
    if not num_pending:
        return states
    discard(states)
    return _compose(chunks, run, values, direction)


def _propagate_chunk_states(
    chunks: DataFrame, states: DataFrame, run: ChunkRunner, direction: int
) -> tuple[DataFrame, int]:
    """Run the chunks with a null ``leaving`` state, propagate the outputs, and count the mispredicted chunks."""
    pending = chunks.join(states.filter("leaving IS NULL"), CHUNK_KEY)
    recomputed = map_batches(
        pending, partial(_run_speculative_chunks, run=run), states.schema.toDDL()
    )
    evaluated = stored(states.filter("leaving IS NOT NULL").unionByName(recomputed))
    propagated = evaluated.selectExpr(
        "sequence", f"chunk + {direction} AS chunk", "leaving AS handed"
    )
    joined = evaluated.join(propagated, CHUNK_KEY, "left").fillna(0, ["handed"])
    states, metrics = stored_with(
        joined.selectExpr(
            *CHUNK_KEY,
            "handed AS entering",
            "if(handed = entering, leaving, NULL) AS leaving",
        ),
        settled=count("leaving"),
    )
    discard(evaluated)
    return states, metrics["rows"] - metrics["settled"]


def _compose(
    chunks: DataFrame, run: ChunkRunner, values: int, direction: int
) -> DataFrame:
    """Compose each chunk's transition table with its predecessors' until the output is independent of the input."""
    schema = f"{chunks.select(*CHUNK_KEY).schema.toDDL()}, results array<int>"
    tables = stored(
        map_batches(
            chunks, partial(_tabulate_transitions, run=run, values=values), schema
        )
    )
    stride = 1
    has_pending = True
    while has_pending:
        predecessors = tables.selectExpr(
            "sequence", f"chunk + {direction * stride} AS chunk", "results AS earlier"
        )
        compose_expr = f"transform(coalesce(earlier, array_repeat(0, {values})), value -> results[value]) AS results"
        prev_tables, (tables, metrics) = tables, stored_with(
            tables.join(predecessors, CHUNK_KEY, "left").selectExpr(
                *CHUNK_KEY, compose_expr
            ),
            open=expr("count_if(array_min(results) < array_max(results))"),
        )
        stride = 2 * stride
        has_pending = metrics["open"] > 0
        discard(prev_tables)
    propagated = tables.selectExpr(
        "sequence", f"chunk + {direction} AS chunk", "results[0] AS entering"
    )
    resolved = stored(
        tables.select(*CHUNK_KEY)
        .join(propagated, CHUNK_KEY, "left")
        .fillna(0, ["entering"])
    )
    discard(tables)
    return resolved


def _run_speculative_chunks(batch: pa.RecordBatch, run: ChunkRunner) -> Columns:
    output_states = [run(chunk, chunk["entering"]) for chunk in batch.to_pylist()]
    return {
        **{name: batch[name] for name in (*CHUNK_KEY, "entering")},
        "leaving": output_states,
    }


def _tabulate_transitions(
    batch: pa.RecordBatch, run: ChunkRunner, values: int
) -> Columns:
    transitions = [
        [run(chunk, state) for state in range(values)] for chunk in batch.to_pylist()
    ]
    return {**{name: batch[name] for name in CHUNK_KEY}, "results": transitions}
