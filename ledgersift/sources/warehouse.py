"""Day-partitioned output tables with atomic commits.

Overwriting a plain Parquet directory in place leaves partial output if the job fails. Instead, every write goes to
a new directory, ``<table>/<write id>/day=<first step>``, and a small JSON manifest in ``_commits`` then records the
partition directories of each table. Data files are immutable, and a failed job leaves only unreferenced directories.
If two applications commit simultaneously or make concurrent changes to the same table, at least one fails.
"""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid
from collections import Counter, deque
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright
from pyspark.sql.types import StructType

from ledgersift import scratch
from ledgersift.functions.steps import window_start
from ledgersift.settings import STEPS_PER_DAY
from ledgersift.sources.files import Folder

log = logging.getLogger(__name__)

Days = Collection[int | None]

_COMMITS = "_commits"
_DAY = "day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Small pages let lookups on a sort column skip most of a file using the Parquet page index.
_ROWS_PER_PAGE = 2_000
_VALUES_PER_BLOOM_FILTER = 2_000
# Amounts, IDs and accounts have high cardinality within a file, so dictionary encoding them only slows the write.
_DICTIONARY_COLUMNS = (
    "step",
    "arrival_step",
    "type",
    "reason_code",
    "isfraud",
    "file_name",
    "primary_reason_text",
)
_ID_BLOCK_BITS = 17
_SALTS_PER_DAY = 8
_commit_lock = threading.Lock()


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    Attributes:
        step_column: Column used to derive the day partition. If None, the table is unpartitioned.
        sort_by: Columns to sort by within each file.
        bloom_column: Column with a Bloom filter, for lookups in small files that are sorted by other columns.
    """

    name: str
    schema: StructType
    step_column: str | None = None
    sort_by: tuple[str, ...] = ()
    bloom_column: str | None = None
    file_format: str = "parquet"

    def day(self) -> Column:
        """Return the expression for a row's day partition value."""
        return (
            window_start(self.step_column, STEPS_PER_DAY)
            if self.step_column
            else lit(None).cast("long")
        )


class WriteResult(NamedTuple):
    """The row count, day partitions and observed metrics of a single write."""

    row_count: int = 0
    days: frozenset[int | None] = frozenset()
    metrics: Mapping[str, Any] = {}


class MissingTableError(LookupError):
    """Raised when a required table has not been written by an upstream job."""


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job has concurrently modified a table that is being updated."""


class Snapshot:
    """A view of all warehouse tables and job progress metadata (``notes``) as of one commit."""

    def __init__(
        self, spark: SparkSession, folder: Folder, commit: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.notes: dict[str, Any] = dict(commit["notes"])
        self._folder = folder
        self._tables: dict[str, dict[str, Any]] = dict(commit["tables"])

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._tables

    def revision(self, table: Table) -> str | None:
        """Return a revision ID that changes with the table's data, or None if the table does not exist."""
        return self._tables[table.name]["revision"] if self.has(table) else None

    def days(self, table: Table) -> set[int | None]:
        """Return the day partitions that contain rows, or an empty set if the table does not exist."""
        return set(self._parts(table).values())

    def paths(self, table: Table, days: Days | None = None) -> list[str]:
        """Return the table's partition paths, optionally filtered to ``days``."""
        if not self.has(table):
            raise MissingTableError(
                f"{self._folder.root} has no table '{table.name}'; run the job that stores it."
            )
        return [
            self._folder.path(path)
            for path, day in self._parts(table).items()
            if days is None or day in days
        ]

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, other partitions are pruned before file listing."""
        if paths := self.paths(table, days):
            return self.spark.read.load(paths, table.file_format, table.schema)
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's write and partition directories not referenced by this commit, for retention cleanup.

        Do not delete recent ones: a running job may be writing to them or reading them from an older snapshot.
        """
        partitions, unused = self._parts(table), []
        active_ids = {partition.split("/")[1] for partition in partitions}
        for write_id in self._folder.children(table.name):
            path = f"{table.name}/{write_id}"
            unused += (
                self._parts_in(path, table).keys() - partitions.keys()
                if write_id in active_ids
                else [path]
            )
        return sorted(map(self._folder.path, unused))

    def _parts(self, table: Table) -> dict[str, int | None]:
        return self._tables[table.name]["parts"] if self.has(table) else {}

    def _parts_in(self, write_dir: str, table: Table) -> dict[str, int | None]:
        if not table.step_column:
            return {write_dir: None}
        values = [
            name.partition("=")[2]
            for name in self._folder.children(write_dir)
            if name.startswith(f"{_DAY}=")
        ]
        return {
            f"{write_dir}/{_DAY}={value}": (
                None if value == _NULL_PARTITION else int(value)
            )
            for value in values
        }


class Update(Snapshot):
    """An atomic multi-table transaction. Reads within it see its uncommitted writes."""

    def create(self, *tables: Table) -> None:
        """Create each table as empty if it does not already exist."""
        for table in tables:
            self._register(table, self._parts(table))

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._register(table, {})

    def append(
        self,
        table: Table,
        rows: DataFrame,
        dropping_days: Days = (),
        keeping: DataFrame | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Drop the ``dropping_days`` partitions, retaining the rows in ``keeping``, and append ``rows``."""
        retained_partitions = {
            path: day
            for path, day in self._parts(table).items()
            if day not in dropping_days
        }
        write_dir = self._folder.new_entry(f"{table.name}/")
        observed_metrics = write_table(
            rows, table, self._folder.path(write_dir), keeping, **metrics
        )
        row_count = observed_metrics.pop("row_count")
        log.debug("%s: wrote %d rows", table.name, row_count)
        new_partitions = self._parts_in(write_dir, table) if row_count else {}
        self._register(table, retained_partitions | new_partitions)
        return WriteResult(
            row_count, frozenset(new_partitions.values()), observed_metrics
        )

    def replace(
        self, table: Table, rows: DataFrame, days: Days | None = None
    ) -> WriteResult:
        """Overwrite the whole table, or only the ``days`` partitions, ignoring input rows outside them."""
        if days is None:
            return self.append(table, rows, self.days(table))
        if not days:
            self.create(table)
            return WriteResult()
        in_days = table.day().isin(*[day for day in days if day is not None])
        return self.append(
            table,
            rows.filter(in_days | table.day().isNull() if None in days else in_days),
            days,
        )

    def compact(self, table: Table, max_folders: int = 1) -> WriteResult:
        """Compact day partitions that span more than ``max_folders`` directories, preserving the revision ID."""
        fragmented_days = {
            day
            for day, count in Counter(self._parts(table).values()).items()
            if count > max_folders
        }
        if not fragmented_days:
            return WriteResult()
        revision = self.revision(table)
        result = self.append(table, self.read(table, fragmented_days), fragmented_days)
        self._tables[table.name]["revision"] = revision
        return result

    def changes_since(self, commit: dict[str, Any]) -> dict[str, dict[str, Any]]:
        """Return the table and ``notes`` entries that differ from the given commit."""
        return {
            section: {
                name: value
                for name, value in entries.items()
                if commit[section].get(name) != value
            }
            for section, entries in (("tables", self._tables), ("notes", self.notes))
        }

    def _register(self, table: Table, partitions: dict[str, int | None]) -> None:
        if not self.has(table) or partitions != self._parts(table):
            self._tables[table.name] = {
                "revision": uuid.uuid4().hex,
                "parts": partitions,
            }


class Warehouse:
    """A directory of output tables that share a commit log."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._replaced: deque[tuple[float, str]] = deque()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse under the shared checkpoint directory."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.folder, self._load(self._latest_version()))

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table, days)

    def replace(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite a table in a single commit."""
        with self.update() as update:
            return update.replace(table, rows)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits when the ``with`` block exits. Nothing is committed if it raises."""
        base = self._load(self._latest_version())
        update = Update(self.spark, self.folder, base)
        yield update
        changes = update.changes_since(base)
        if not any(changes.values()):
            return
        with _commit_lock:
            version = self._latest_version()
            head = self._load(version)
            for name in changes["tables"]:
                if head["tables"].get(name) != base["tables"].get(name):
                    raise ConcurrentUpdateError(
                        f"Table '{name}' was changed by another job; run this one again."
                    )
            commit = {
                section: head[section] | changed for section, changed in changes.items()
            }
            self.folder.publish_text(_get_commit_path(version + 1), json.dumps(commit))
            superseded_paths = _get_part_paths(head) - _get_part_paths(commit) | {
                _get_commit_path(version)
            }
            self._replaced.extend((time.monotonic(), path) for path in superseded_paths)

    def free_replaced(self, retention_seconds: float = 0) -> None:
        """Delete files from this run that this instance's commits superseded at least ``retention_seconds`` ago.

        Readers of older snapshots must finish within the retention period. Files from previous runs are never
        deleted; list them with ``unused_folders`` and ``superseded_commits``.
        """
        with _commit_lock:
            while (
                self._replaced
                and self._replaced[0][0] <= time.monotonic() - retention_seconds
            ):
                self.folder.remove(self._replaced.popleft()[1])

    def superseded_commits(self) -> list[str]:
        """List all commit files except the latest, for a retention policy to delete once they expire."""
        return [
            self.folder.path(f"{_COMMITS}/{name}")
            for name in self.folder.children(_COMMITS)[:-1]
        ]

    def _latest_version(self) -> int:
        latest = self.folder.last_child(_COMMITS)
        return int(latest.removesuffix(".json")) if latest else 0

    def _load(self, version: int) -> dict[str, Any]:
        return (
            json.loads(self.folder.read_text(_get_commit_path(version)))
            if version
            else {"tables": {}, "notes": {}}
        )


def _get_part_paths(commit: dict[str, Any]) -> set[str]:
    return {path for table in commit["tables"].values() for path in table["parts"]}


def _get_commit_path(version: int) -> str:
    return f"{_COMMITS}/{version:012d}.json"


def write_table(
    rows: DataFrame,
    table: Table,
    path: str,
    existing_df: DataFrame | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Write ``rows`` to a new directory with the table's schema and layout. Return ``row_count`` and the metrics.

    ``existing_df`` holds additional rows read from the table. They are already clustered by day, so they are copied
    without a shuffle.
    """
    rows = rows.selectExpr(*table.schema.names)
    if rows.schema.simpleString() != table.schema.simpleString():
        raise ValueError(
            f"'{table.name}' holds {table.schema.simpleString()}, not {rows.schema.simpleString()}"
        )
    partition_cols = [_DAY] if table.step_column else []
    rows = (
        _repartition_by_day(rows, table) if partition_cols else rows.hint("rebalance")
    )
    if existing_df is not None:
        rows = rows.unionByName(
            existing_df.withColumns(dict.fromkeys(partition_cols, table.day()))
        )
    rows, observation = scratch.observe(rows, **metrics)
    if partition_cols or table.sort_by:
        rows = rows.sortWithinPartitions(*partition_cols, *table.sort_by)
    rows.write.save(
        path, table.file_format, partitionBy=partition_cols, **_format_options(table)
    )
    return observation.get


def _repartition_by_day(rows: DataFrame, table: Table) -> DataFrame:
    """Rebalance rows by day for evenly sized files, coalescing small partitions and splitting large ones.

    Row IDs increase over time, so salting by ID block spreads high-volume days across tasks while keeping
    low-volume days mostly together.
    """
    rows = rows.withColumn(_DAY, table.day())
    if "tx_rowid" not in rows.columns:
        return rows.hint("rebalance", _DAY)
    salt = pmod(shiftright("tx_rowid", _ID_BLOCK_BITS), lit(_SALTS_PER_DAY))
    return rows.withColumn("_salt", salt).hint("rebalance", _DAY, "_salt").drop("_salt")


def _format_options(table: Table) -> dict[str, int | bool]:
    if table.file_format == "json":
        return {"ignoreNullFields": False}
    options = {
        "parquet.page.row.count.limit": _ROWS_PER_PAGE,
        "parquet.enable.dictionary": False,
    }
    options |= {
        f"parquet.enable.dictionary#{name}": True for name in _DICTIONARY_COLUMNS
    }
    if table.bloom_column:
        options[f"parquet.bloom.filter.expected.ndv#{table.bloom_column}"] = (
            _VALUES_PER_BLOOM_FILTER
        )
    return options
