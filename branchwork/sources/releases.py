"""Atomic, idempotent publishing of Parquet tables with optimistic concurrency control.

Spark can't modify Parquet files in place, so every change to a table is written to a new directory, and a small
manifest then lists the directories that make up the table::

    <output>/<table>/release=00000007.<step>.<token>/<partition column>=<value>/part-*.parquet
    <output>/<table>/_releases/00000007.json
    <output>/<table>/_steps/<job>/<run id>.json

A release is committed once its manifest exists, so readers see all of a change or none of it, and the output of an
interrupted write is never read. A writer uses the next number after the release it started from, and fails if a
concurrent writer has already committed that number. Publishing overwrites nothing, so a job can safely read the table
that it is replacing.

The partition column is not stored in the files, so a manifest can remap a directory to another partition value. This
allows a version to be retired or restored as a metadata-only operation.

A manifest records its own step, and the next writer creates a marker file for that step before committing. A restarted
job can therefore detect a completed step with a single lookup in either, no matter how old the step is.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from branchwork.operators.frames import union_all
from branchwork.operators.skew import rebalance_for_write
from branchwork.sources.folders import StoragePath
from branchwork.sources.tables import MergedTable, Table

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition column value as a string, or None for null.
PartitionValue = str | None

# Maps each data directory of a table to its partition value.
FolderPartitions = dict[str, PartitionValue]


class ConflictError(RuntimeError):
    """Another writer modified the table after this one read it. Nothing was published; rerun the job."""


class RunIdError(ValueError):
    """A run ID was reused with different parameters, so this is not a restart of that run."""


class ReleaseExpiredError(LookupError):
    """The release is no longer retained."""


class WriteMode(Enum):
    """How a release affects previously published rows."""

    REPLACE = "replace"
    REPLACE_SLICES = "slices"
    APPEND = "append"


@dataclass(frozen=True)
class Step:
    """Identifies a write by its job, run ID and job parameters."""

    job: str
    run_id: str
    parameters: str = ""

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.name):
            raise ValueError(
                f"A run id may hold only letters, digits, '_', '.' and '-': {self.run_id!r}"
            )

    @property
    def name(self) -> str:
        return f"{self.job}.{self.run_id}"


@dataclass(frozen=True)
class Manifest:
    """Release metadata: its data ``folders``, its ``columns``, and its step's commit record, keyed by job and run ID.

    ``relabelled`` holds the directories remapped to a partition value other than the one in their path.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    steps: dict[str, dict[str, dict]] = field(default_factory=dict)
    relabelled: FolderPartitions = field(default_factory=dict)
    columns: dict[str, str] = field(default_factory=dict)

    @property
    def parts(self) -> FolderPartitions:
        return {
            folder: self.relabelled.get(folder, _parse_partition_value(folder))
            for folder in self.folders
        }


class PublishedTable:
    """A snapshot of an output table as of when it was opened, plus any releases published through this instance."""

    def __init__(self, spark: SparkSession, output: str, table: Table):
        self._spark = spark
        self.table = table
        self._folder = f"{output}/{table.name}"
        self._latest = self._manifest(max(self._numbers("json"), default=0))

    def exists(self) -> bool:
        return self._latest.number > 0

    @property
    def number(self) -> int:
        """The latest release number, or 0 if there is none."""
        return self._latest.number

    @property
    def slices(self) -> set[PartitionValue]:
        return set(self._latest.parts.values())

    @property
    def as_stored(self) -> Table:
        """The table definition with all published columns, including those missing from its declared schema."""
        columns = {**self.table.columns, **self._latest.columns}
        return (
            self.table
            if columns == self.table.columns
            else replace(self.table, columns=columns)
        )

    def has_step(self, step: Step) -> bool:
        return self._record(step) is not None

    def note_of(self, step: Step) -> dict | None:
        return (self._record(step) or {}).get("note")

    def note_by(self, job: str, run_id: str) -> dict | None:
        """Return the note recorded by another run, regardless of its parameters."""
        return (self._any_record(Step(job, run_id)) or {}).get("note")

    def read(self, before: Step | None = None) -> DataFrame | None:
        """Read the latest release, or the one preceding the given step. Return None if there is no such release."""
        if before and (record := self._record(before)):
            return (
                self.read_release(record["number"] - 1)
                if record["number"] > 1
                else None
            )
        return self._scan(self._latest.parts) if self.exists() else None

    def read_after(self, step: Step) -> DataFrame | None:
        """Read the step's release, falling back to the latest if it published nothing or its release has expired."""
        record = self._record(step)
        is_superseded = (
            record
            and record["number"] < self._latest.number
            and record["number"] in self.kept_releases()
        )
        return self.read_release(record["number"]) if is_superseded else self.read()

    def kept_releases(self) -> range:
        return range(
            max(self._numbers("expired"), default=0) + 1, self._latest.number + 1
        )

    def read_release(self, number: int) -> DataFrame:
        """Read the table as of the given release number."""
        if number not in self.kept_releases():
            raise ReleaseExpiredError(f"{self._folder} keeps no release {number}.")
        return self._scan(self._manifest(number).parts)

    def read_step(self, step: Step) -> DataFrame:
        """Read only the rows written by the given step, with their original partition values."""
        if (record := self._record(step)) is None:
            raise LookupError(
                f"Step {step.name} has published nothing in {self._folder}."
            )
        return self._scan(self._parts_in(record["folder"]) if record["folder"] else {})

    def publish(
        self,
        df: DataFrame | None,
        step: Step,
        mode: WriteMode = WriteMode.REPLACE,
        partition_map: Mapping[PartitionValue, PartitionValue] | None = None,
        note: dict | None = None,
    ) -> str | None:
        """Publish ``df`` as the next release, unless the step is already committed. Return the new directory, if any.

        If ``partition_map`` is given, only the existing partitions it lists are retained, each under its mapped value
        and without rewriting data. An optional ``note`` is stored in the step's commit record.
        """
        if self.has_step(step):
            log.info(
                "Skipping %s of %s, which is already published", step.name, self._folder
            )
            return None
        folder, new_parts = (None, {}) if df is None else self._write(df, step)
        replaced_values = {
            WriteMode.REPLACE: self.slices,
            WriteMode.REPLACE_SLICES: set(new_parts.values()),
            WriteMode.APPEND: set(),
        }[mode]
        partition_map = (
            {value: value for value in self.slices}
            if partition_map is None
            else partition_map
        )
        retained_values = partition_map.keys() - replaced_values
        retained_parts = {
            part: partition_map[value]
            for part, value in self._latest.parts.items()
            if value in retained_values
        }
        self._commit(step, folder, retained_parts, new_parts, note)
        return folder

    def merge_small_parts(self, step: Step, max_parts: int) -> None:
        """Publish a release that compacts the newest data directories of each partition with more than ``max_parts``.

        To limit write amplification, an older directory is skipped if it is larger than all newer ones combined.
        """
        parts_by_partition = {}
        retained_parts = self._latest.parts
        parts_to_compact = {}
        for folder, value in retained_parts.items():
            parts_by_partition.setdefault(value, []).append(folder)
        for parts in (
            parts for parts in parts_by_partition.values() if len(parts) > max_parts
        ):
            sizes = [
                StoragePath(self._spark, f"{self._folder}/{part}").size()
                for part in parts
            ]
            small_part_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            parts_to_compact.update(
                {
                    part: retained_parts.pop(part)
                    for part in parts[next(small_part_indices, -2) :]
                }
            )
        if parts_to_compact and not self.has_step(step):
            folder, new_parts = self._write(
                rebalance_for_write(self._scan(parts_to_compact), self.table.split_by),
                step,
            )
            self._commit(step, folder, retained_parts, new_parts)

    def expire(self, keep: int, owned_folders: Collection[str] = ()) -> list[str]:
        """Expire all but the latest ``keep`` releases and clean up directories that are no longer referenced.

        Only data in ``owned_folders``, which the calling run created, is deleted. Other unreferenced paths are returned
        for external cleanup. Directories numbered above the latest release are skipped, as a write may be in progress.
        """
        if keep < 1:
            raise ValueError("At least one release must be kept.")
        if expiring := self.kept_releases()[:-keep]:
            self._log_entry(expiring[-1], "expired").create("")
        referenced_folders = {
            folder
            for number in self.kept_releases()
            for folder in self._manifest(number).folders
        }
        referenced_releases = {
            folder.partition("/")[0] for folder in referenced_folders
        }
        orphaned_paths = []
        for release in StoragePath(self._spark, self._folder).names():
            if (
                not (match := re.match(r"release=(\d+)\.", release))
                or int(match[1]) > self._latest.number
            ):
                continue
            for folder in (
                set(self._parts_in(release)) - referenced_folders
                if release in referenced_releases
                else [release]
            ):
                if release in owned_folders:
                    StoragePath(self._spark, f"{self._folder}/{folder}").delete()
                else:
                    orphaned_paths.append(f"{self._folder}/{folder}")
        return sorted(orphaned_paths)

    def _write(self, df: DataFrame, step: Step) -> tuple[str, FolderPartitions]:
        folder = (
            f"release={self._latest.number + 1:08d}.{step.name}.{uuid.uuid4().hex[:12]}"
        )
        self.table.conform(df).write.parquet(
            f"{self._folder}/{folder}", partitionBy=self.table.split_by
        )
        return folder, self._parts_in(folder)

    def _commit(
        self,
        step: Step,
        folder: str | None,
        retained_parts: FolderPartitions,
        new_parts: FolderPartitions,
        note: dict | None = None,
    ) -> None:
        """Commit the next manifest. On a write conflict, delete the new ``folder`` and raise :class:`ConflictError`."""
        for job, runs in self._latest.steps.items():
            for run_id, record in runs.items():
                self._marker(job, run_id).create(json.dumps(record))
        number = self._latest.number + 1
        record = {
            "number": number,
            "folder": folder,
            "parameters": step.parameters,
            "note": note,
        }
        manifest = Manifest(
            number,
            folders=[*retained_parts, *new_parts],
            steps={step.job: {step.run_id: record}},
            relabelled={
                part: value
                for part, value in retained_parts.items()
                if value != _parse_partition_value(part)
            },
            columns=(self.as_stored if retained_parts else self.table).columns,
        )
        if not self._log_entry(number, "json").create(json.dumps(asdict(manifest))):
            if folder:
                StoragePath(self._spark, f"{self._folder}/{folder}").delete()
            raise ConflictError(
                f"Another writer has published release {number} of {self._folder} meanwhile."
            )
        self._latest = manifest
        log.info("Published release %d of %s", number, self._folder)

    def _record(self, step: Step) -> dict | None:
        if (record := self._any_record(step)) and record[
            "parameters"
        ] != step.parameters:
            raise RunIdError(
                f"{step.name} ran with {record['parameters']}, not {step.parameters}; use a new run id."
            )
        return record

    def _any_record(self, step: Step) -> dict | None:
        record = self._latest.steps.get(step.job, {}).get(step.run_id)
        if (
            not record
            and self._latest.number > 1
            and (marker := self._marker(step.job, step.run_id)).exists()
        ):
            record = json.loads(marker.text())
        return record if record and record["number"] <= self._latest.number else None

    def _marker(self, job: str, run_id: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._folder}/_steps/{job}/{run_id}.json")

    def _numbers(self, extension: str) -> list[int]:
        names = StoragePath(self._spark, f"{self._folder}/_releases").names()
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(rf"(\d+)\.{extension}", name))
        ]

    def _log_entry(self, number: int, extension: str) -> StoragePath:
        return StoragePath(
            self._spark, f"{self._folder}/_releases/{number:08d}.{extension}"
        )

    def _manifest(self, number: int) -> Manifest:
        return (
            Manifest(**json.loads(self._log_entry(number, "json").text()))
            if number
            else Manifest()
        )

    def _parts_in(self, release: str) -> FolderPartitions:
        folders = [release]
        if self.table.split_by:
            names = StoragePath(self._spark, f"{self._folder}/{release}").names()
            folders = [
                f"{release}/{name}"
                for name in names
                if name.startswith(f"{self.table.split_by}=")
            ]
        return {folder: _parse_partition_value(folder) for folder in folders}

    def _scan(self, parts: FolderPartitions) -> DataFrame:
        """Read the given directories. Remapped partition values are set as literals, so pruning still applies."""
        if not parts:
            return self.table.empty(self._spark)
        unchanged_folders, remapped_folders = [], {}
        for folder, value in parts.items():
            (
                unchanged_folders
                if value == _parse_partition_value(folder)
                else remapped_folders.setdefault(value, [])
            ).append(folder)
        scans = [self._files_in(unchanged_folders)] if unchanged_folders else []
        for value, folders in remapped_folders.items():
            partition_literal = lit(value).cast(self.table.columns[self.table.split_by])
            scans.append(
                self._files_in(folders).withColumn(
                    self.table.split_by, partition_literal
                )
            )
        df = union_all(scans)
        is_fragmented = len(set(parts.values())) < len(parts)
        return (
            self.table.merge(df)
            if is_fragmented and isinstance(self.table, MergedTable)
            else df
        )

    def _files_in(self, folders: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self.table.ddl).option(
            "basePath", self._folder
        )
        return reader.parquet(
            *(f"{self._folder}/{folder}" for folder in folders)
        ).selectExpr(*self.table.columns)


def slice_named(value: object) -> PartitionValue:
    return None if value is None else str(value)


def _parse_partition_value(folder: str) -> PartitionValue:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value == _NULL_PARTITION else value
