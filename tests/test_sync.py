"""Test that incremental sync of a landed table rewrites exactly the periods that differ from the source."""

from decimal import Decimal
from pathlib import Path

import pytest
from branchwork.plans.intake import sync_changed_periods
from branchwork.sources.catalog import read_table
from branchwork.sources.tables import HISTORY, LEDGER
from tests.networks import make_rows
from tests.support import (
    Stopped,
    assert_same_rows,
    count_stored_rows,
    inject_publish_failure,
    write_tables,
)


def make_ledger_rows(*rows):
    """Build ledger rows with an amount of 1 from (period, earner, seller, remark) tuples."""
    return make_rows(
        LEDGER,
        *(
            (*pair, period, "POUT1", Decimal(1), None, remark)
            for period, *pair, remark in rows
        )
    )


# Changes by period: 1 none, 2 remark updated, 3 null moved, 4 row duplicated, 5 duplicates' IDs swapped, 6 deleted, 7 added.
PREVIOUS_ROWS = [
    (1, 5, 6, "a"),
    (2, 5, 6, "a"),
    (3, 5, None, None),
    (4, 5, 6, ""),
    *[(5, 5, 6, "a")] * 2,
    (6, 5, 6, "a"),
]
CURRENT_ROWS = [
    (1, 5, 6, "a"),
    (2, 5, 6, "A"),
    (3, None, 5, None),
    *[(4, 5, 6, ""), (5, 6, 5, "a")] * 2,
    (7, 5, 6, "a"),
]
EXPECTED_CHANGE_COUNTS = {
    1: (0, 0, 1),
    2: (1, 1, 1),
    3: (1, 1, 1),
    4: (1, 0, 2),
    5: (2, 2, 2),
    6: (0, 1, 0),
    7: (1, 0, 1),
}


def get_file_mtimes(output):
    return {file: file.stat().st_mtime_ns for file in Path(output).rglob("*.parquet")}


def test_rewrites_only_changed_periods_even_when_counts_and_totals_match(
    spark, tmp_path, output
):
    previous_source = write_tables(
        tmp_path / "earlier",
        {LEDGER: make_ledger_rows(*PREVIOUS_ROWS, (None, 1, 2, None))},
    )
    current_source = write_tables(
        tmp_path / "today", {LEDGER: make_ledger_rows(*CURRENT_ROWS, (None, 1, 2, ""))}
    )
    sync_changed_periods(spark, previous_source, output)
    initial_mtimes = get_file_mtimes(output)
    initial_count = count_stored_rows(output, LEDGER)

    expected = [
        (
            LEDGER.name,
            period,
            added,
            removed,
            added + removed > 0,
            row_count,
            Decimal(row_count),
        )
        for period, (added, removed, row_count) in {
            **EXPECTED_CHANGE_COUNTS,
            None: (1, 1, 1),
        }.items()
    ]
    with inject_publish_failure(HISTORY.name), pytest.raises(Stopped):
        sync_changed_periods(spark, current_source, output, "monday")
    for _ in range(2):
        assert_same_rows(
            sync_changed_periods(spark, current_source, output, "monday"), expected
        )
    assert_same_rows(
        read_table(spark, output, LEDGER), read_table(spark, current_source, LEDGER)
    )
    assert initial_mtimes.items() <= get_file_mtimes(output).items()
    assert count_stored_rows(output, LEDGER) == initial_count + sum(
        row[5] for row in expected if row[4]
    )


def test_second_sync_rewrites_nothing(spark, unruly, output):
    assert (
        sync_changed_periods(spark, unruly, output)
        .filter("rows_added <> row_count")
        .count()
        == 0
    )
    initial_mtimes = get_file_mtimes(output)
    assert sync_changed_periods(spark, unruly, output).filter("rewritten").count() == 0
    assert get_file_mtimes(output) == initial_mtimes
    for table in (HISTORY, LEDGER):
        assert_same_rows(
            read_table(spark, output, table), read_table(spark, unruly, table)
        )
