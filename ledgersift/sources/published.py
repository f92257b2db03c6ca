"""Tables published at stable paths, ``<folder>/<table>/day=<first step>``, for external tools to read directly.

Each table is written to a staging directory and then renamed into place, so output from different runs is never
mixed. The rename is atomic on HDFS and local disks; on an object store, readers may see a partial result.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgersift import scratch
from ledgersift.sources.files import Folder, escape_glob
from ledgersift.sources.warehouse import Table, write_table

log = logging.getLogger(__name__)

EARLIER_VERSIONS_DIR = "_earlier"


class PublishedTables:
    """A directory of tables for external consumers.

    Versions published by this instance are deleted when replaced. Any other data at a table's path, such as a
    previous run's output, is moved intact to ``_earlier``, because the library deletes only data it created.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self._own_versions: dict[str, tuple[int, ...]] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> PublishedTables:
        """Return a new, empty instance under the shared checkpoint directory."""
        return cls(spark, scratch.new_scratch_path(spark, "published"))

    def publish(self, table_dfs: Iterable[tuple[Table, DataFrame]]) -> dict[str, int]:
        """Stage all tables before replacing any published version, and return the row count per table."""
        staging_dir = self.folder.new_entry("_draft-")
        row_counts = {}
        try:
            for table, df in table_dfs:
                staging_path = self.folder.path(f"{staging_dir}/{table.name}")
                row_counts[table.name] = write_table(df, table, staging_path)[
                    "row_count"
                ]
                if not row_counts[table.name]:
                    # An empty partitioned write produces no data files, so write one for schema inference.
                    df.select(table.schema.names).limit(0).write.save(
                        staging_path, table.file_format, "append"
                    )
            for name in row_counts:
                self._make_room(name, staging_dir)
                self.folder.rename(f"{staging_dir}/{name}", name)
                self._own_versions[name] = self.folder.fingerprint(name)
        finally:
            self.folder.remove(staging_dir)
        return row_counts

    def read(self, table: Table) -> DataFrame:
        """Read every data file under a table's path, as an external tool would."""
        path = escape_glob(self.folder.path(table.name))
        return self.spark.read.load(
            path, table.file_format, table.schema, recursiveFileLookup=True
        )

    def day_folders(self, table: Table) -> list[str]:
        """Return the paths of a table's day partitions."""
        partitions = [name for name in self.folder.children(table.name) if "=" in name]
        return [
            self.folder.path(f"{table.name}/{partition}") for partition in partitions
        ]

    def _make_room(self, name: str, staging_dir: str) -> None:
        if not self.folder.exists(name):
            return
        if self._own_versions.get(name) == self.folder.fingerprint(name):
            self.folder.rename(name, f"{staging_dir}/_own/{name}")
        else:
            backup_dir = f"{EARLIER_VERSIONS_DIR}/{name}-{uuid.uuid4().hex}"
            self.folder.rename(name, backup_dir)
            log.info("the earlier %s is kept in %s", name, self.folder.path(backup_dir))
