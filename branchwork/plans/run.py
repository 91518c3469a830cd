"""The context of a job run: its source, its output and idempotent restarts."""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from branchwork.operators.versions import Change
from branchwork.sources.catalog import Source, read_table, source_names
from branchwork.sources.folders import StoragePath, new_scratch_path, scratch_scope
from branchwork.sources.releases import (
    WriteMode,
    PublishedTable,
    PartitionValue,
    Step,
    slice_named,
)
from branchwork.sources.tables import Table, VersionedTable

Output = str | PathLike | None


@dataclass(frozen=True)
class Run:
    """A job run that publishes each table atomically and at most once.

    Restarting an interrupted job with the same output, id and parameters skips the tables it already published and
    completes the rest. Reusing an id with different parameters is an error. A run reads a snapshot of each table as of
    first access, and fails to publish if another writer has changed the table since (optimistic concurrency).

    The source is read-only. A versioned table is read from the source only until its first release in the output;
    after that, each run builds on the previous one.
    """

    spark: SparkSession
    source: Source
    output: str
    step: Step
    _opened: dict[Table, PublishedTable] = field(default_factory=dict, repr=False)
    _made: set[str] = field(default_factory=set, repr=False)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        job: str,
        source: Source,
        output: Output = None,
        run_id: str | None = None,
        **parameters: object,
    ) -> "Run":
        """Start a run. Defaults to a new id and a temporary output that is deleted when the application exits."""
        parameters_json = json.dumps(
            {"source": source_names(source), **parameters}, sort_keys=True, default=str
        )
        step = Step(job, run_id or uuid.uuid4().hex, parameters_json)
        if output:
            return cls(spark, source, str(output).rstrip("/"), step)
        scratch_path = new_scratch_path(spark, job)
        StoragePath(spark, scratch_path).delete_on_exit()
        return cls(spark, source, scratch_path, step)

    def phase(self, name: str) -> "Run":
        """Return a new phase of this run, which takes fresh table snapshots and may publish each table once more."""
        return replace(
            self, step=replace(self.step, job=f"{self.step.job}.{name}"), _opened={}
        )

    def batch(self, spark: SparkSession, batch_id: int) -> "Run":
        """Return the run for one micro-batch of a stream."""
        return Run(
            spark,
            self.source,
            self.output,
            replace(self.step, run_id=f"batch-{batch_id}"),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest state of an input table."""
        published_df = (
            self.releases(table).read() if isinstance(table, VersionedTable) else None
        )
        return (
            read_table(self.spark, self.source, table)
            if published_df is None
            else published_df
        )

    def previous(self, table: Table) -> DataFrame | None:
        """Read a table as it was before this run changed it, even after a restart. Returns None if it didn't exist."""
        published_df = self.releases(table).read(before=self.step)
        if published_df is None and isinstance(table, VersionedTable):
            return read_table(self.spark, self.source, table)
        return published_df

    def has_published(self, table: Table) -> bool:
        return self.releases(table).has_step(self.step)

    def published(self, table: Table) -> DataFrame:
        """Read a table as it is currently visible to readers of the output."""
        if (
            published_df := PublishedTable(self.spark, self.output, table).read()
        ) is not None:
            return published_df
        return (
            self.read(table)
            if isinstance(table, VersionedTable)
            else table.empty(self.spark)
        )

    def result(self, table: Table) -> DataFrame:
        """Read an output table as this run left it, ignoring changes by later runs."""
        return self.releases(table).read_after(self.step)

    def written(self, table: Table) -> DataFrame:
        """Read only the rows that this run wrote to a table."""
        return self.releases(table).read_step(self.step)

    def note(self, table: Table) -> dict | None:
        """Return the metadata that this run recorded when it published a table. It persists across restarts."""
        return self.releases(table).note_of(self.step)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the published rows."""
        self._release(table, df, WriteMode.REPLACE)
        return self.written(table)

    def adopt(self, table: VersionedTable) -> None:
        """Copy a table unchanged from the source if it is not in the output. Call this before the run accesses it."""
        bootstrap_run = self.phase("adopt")
        if not bootstrap_run.releases(table).exists():
            bootstrap_run.publish(table, bootstrap_run.read(table))

    def change(
        self,
        table: VersionedTable,
        plan_change: Callable[[DataFrame], Change],
        note: dict | None = None,
    ) -> DataFrame:
        """Publish the change built by ``plan_change`` and return the updated table.

        ``plan_change`` receives the table with its plain column names, and is skipped if this run already published it.
        Only new rows are written; status changes to stored rows go in the manifest. The exception is a table that is
        not yet in the output, whose retained rows are copied from the source.
        """
        if self.has_published(table):
            return self.result(table)
        with scratch_scope():
            releases = self.releases(table)
            stored_df = table.to_plain(self.previous(table))
            change = plan_change(stored_df)
            df = change.live_rows if releases.exists() else change.applied_to(stored_df)
            status_mapping = change.of_statuses(
                self.spark, [status and int(status) for status in releases.slices]
            )
            retained_partitions = {
                slice_named(old): slice_named(new)
                for old, new in status_mapping.items()
            }
            self._release(
                table,
                None if df is None else table.to_stored(df),
                WriteMode.APPEND,
                retained_partitions,
                note,
            )
        return self.result(table)

    def publish_slices(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._release(table, df, WriteMode.REPLACE_SLICES)

    def replace_slices(
        self,
        table: Table,
        values: Collection,
        df: DataFrame | None,
        note: dict | None = None,
    ) -> None:
        """Overwrite only the partitions in ``values`` with ``df``, clearing those for which it has no rows."""
        retained_partitions = {
            value: value
            for value in self.releases(table).slices - set(map(slice_named, values))
        }
        self._release(table, df, WriteMode.APPEND, retained_partitions, note)

    def append(self, table: Table, df: DataFrame, note: dict | None = None) -> None:
        """Append rows without rewriting existing ones. A versioned table's first release includes its source rows."""
        if isinstance(table, VersionedTable) and not self.releases(table).exists():
            df = self.read(table).unionByName(df)
        self._release(table, df, WriteMode.APPEND, None, note)

    def expire(self, table: Table, keep: int) -> list[str]:
        """Keep only the latest releases. Delete unreferenced folders created by this run and return the rest."""
        return PublishedTable(self.spark, self.output, table).expire(keep, self._made)

    def releases(self, table: Table) -> PublishedTable:
        if table not in self._opened:
            self._opened.setdefault(
                table, PublishedTable(self.spark, self.output, table)
            )
        return self._opened[table]

    def _release(
        self,
        table: Table,
        df: DataFrame | None,
        mode: WriteMode,
        retained_partitions: Mapping[PartitionValue, PartitionValue] | None = None,
        note: dict | None = None,
    ) -> None:
        if folder := self.releases(table).publish(
            df, self.step, mode, retained_partitions, note
        ):
            self._made.add(folder)
