"""Readers and writers for a directory of CSV exports.

An export is either a single file or a ``file_name=<name>`` directory whose part files are concatenated in name
order, which is how Spark writes output that is too large for one task. Subdirectories are searched recursively.
Exports are read as text lines by input split, so large exports are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    spark_partition_id,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)

from ledgersift.functions.csv_fields import BYTE_ORDER_MARK
from ledgersift.sources.files import Folder, build_file_stream_reader, escape_glob

_LINE_SCHEMA = "line_text string"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_EXPORT_PART_REGEX = r"(?<=/)file_name=([^/]*)/[^/]*\z"
_HIDDEN_EXPORT_GLOB = "{[_.]*,[_.]*/*}.[cC][sS][vV]{,.gz,.bz2}"


class HiddenExportError(ValueError):
    """Raised when a directory contains exports that Spark would silently skip as hidden files."""


def read_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read every line in the directory, with its file ``path`` and input split offset (``block``)."""
    _validate_export_folder(spark, export_dir)
    return _read_lines(spark, [export_dir])


def stream_exports(
    spark: SparkSession, export_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the ``export`` key of each incoming file, for use with ``read_named_exports``.

    Exports must appear atomically, so rename them into the directory. A multipart export yields one row per part.
    """
    _validate_export_folder(spark, export_dir)
    files_df = (
        build_file_stream_reader(spark, batch_bytes)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(export_dir)
    )
    return files_df.select(export_key(col("path")).alias("export"))


def read_named_exports(spark: SparkSession, export_paths: Sequence[str]) -> DataFrame:
    """Read all part files of the given exports, with the same output schema as ``read_exports``."""
    return _read_lines(spark, [escape_glob(path) for path in export_paths])


def fingerprint_exports(spark: SparkSession, export_dir: str) -> str | None:
    """Return a fingerprint that changes when a file is added, removed or rewritten, or None if there are no files."""
    _validate_export_folder(spark, export_dir)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(export_dir)
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}" if count else None


def export_key(path: Column) -> Column:
    """Return the key shared by all part files of an export."""
    return regexp_replace(path, _EXPORT_PART_REGEX, "file_name=$1")


def export_name(path: Column) -> Column:
    """Return the base name of the export that a file belongs to."""
    decoded = _percent_decode(path)
    partition_value = _percent_decode(regexp_extract(decoded, _EXPORT_PART_REGEX, 1))
    return when(decoded.rlike(_EXPORT_PART_REGEX), partition_value).otherwise(
        substring_index(decoded, "/", -1)
    )


def restore_exports(archive_df: DataFrame, export_dir: str) -> None:
    """Write archived lines out as exports again, into a folder that does not exist yet."""
    sort_cols = ["file_name", "line_no"]
    line = col("line_text")
    # Readers strip one BOM from the start of each part file, so a first line that starts with one needs a second.
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    bom = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    df = archive_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    df.select("file_name", concat(bom, line).alias("line_text")).write.partitionBy(
        "file_name"
    ).text(export_dir)


def _validate_export_folder(spark: SparkSession, export_dir: str) -> None:
    if not Folder(spark, export_dir).exists():
        raise FileNotFoundError(f"No CSV exports to load: {export_dir} does not exist.")
    if hidden := Folder(spark, export_dir).find(_HIDDEN_EXPORT_GLOB):
        raise HiddenExportError(
            f"Names that begin with '_' or '.' cannot be loaded; rename {', '.join(hidden)}."
        )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    lines_df = spark.read.schema(_LINE_SCHEMA).text(paths, recursiveFileLookup=True)
    return lines_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        "line_text",
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
