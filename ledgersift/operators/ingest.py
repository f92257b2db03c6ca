"""Parse CSV export lines into typed transactions. The ``fate`` column records the parse status of every line.

An export consists of one or more part files, which Spark reads in input splits identified by ``block``. The
``place`` column is a sequence number that is consecutive within each split.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    first,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from ledgersift import scratch
from ledgersift.functions import csv_fields
from ledgersift.functions.money import nullify_non_finite
from ledgersift.functions.nulls import coalesce_false, all_not_null
from ledgersift.operators.joins import Lookup
from ledgersift.schemas import TRANSACTION_FIELDS
from ledgersift.sources.exports import export_name, export_key

LOADED = "LOADED"
BLANK = "BLANK"
HEADER = "HEADER"
BAD_QUOTING = "BAD_QUOTING"
TOO_MANY_FIELDS = "TOO_MANY_FIELDS"
BAD_NUMBER = "BAD_NUMBER"
NOT_AN_EXPORT = "NOT_AN_EXPORT"
REJECTION_REASONS = (BAD_QUOTING, TOO_MANY_FIELDS, BAD_NUMBER, NOT_AN_EXPORT)

_NUMERIC_FIELDS = {
    name: data_type
    for name, data_type in TRANSACTION_FIELDS.items()
    if isinstance(data_type, NumericType)
}


class IngestResult(NamedTuple):
    """The parsed and rejected data lines of a set of exports.

    Attributes:
        transactions: the valid lines as typed rows, with their ``file_name``, any unexpected header columns
            in the map ``extra_columns``, and a sequential ``tx_rowid`` from 1, ordered by file name and line.
        rejected: the invalid lines, with their file name, line number and rejection reason.
    """

    transactions: DataFrame
    rejected: DataFrame


def ingest_exports(lines: DataFrame) -> IngestResult:
    """Parse the lines read by ``ledgersift.sources.exports`` and assign row ids and line numbers.

    One pass finds the headers and another parses. Numbering uses per-split row counts, so the lines themselves
    are not shuffled and a large file is numbered in parallel. A non-export file, whose first line has no known
    column and whose name has no CSV extension, is rejected in full.
    """
    lines = lines.withColumn("place", monotonically_increasing_id())
    part_files = Lookup(
        _with_header_layout(_get_file_headers(lines)).withColumn(
            "is_stray", _is_non_export_file()
        ),
        ["path"],
    )
    status = when(col("is_stray") & (col("fate") != BLANK), NOT_AN_EXPORT).otherwise(
        col("fate")
    )
    validated = _parse_and_validate_lines(part_files.join(lines)).withColumn(
        "fate", status
    )
    validated = validated.select(
        "part_id",
        "block",
        "place",
        "fate",
        "bad_column",
        when(_is_rejected(), col("line_text")).alias("line_text"),
        *TRANSACTION_FIELDS,
        "extra_columns",
    )
    # The counter advances only when its branch is evaluated, so the loaded lines of a split get consecutive ids.
    loaded_position = when(col("fate") == LOADED, monotonically_increasing_id())
    spooled = scratch.spool(validated.withColumn("loaded_place", loaded_position)).rows
    with_offsets = Lookup(
        _compute_split_offsets(spooled, part_files.rows), ["part_id", "block"]
    ).join(spooled)
    data_lines = with_offsets.filter(
        ~col("place").eqNullSafe(col("header_place"))
    ).withColumns(
        {
            "tx_rowid": col("loaded_place") + col("row_shift"),
            "line_no": col("place") + col("line_shift"),
        }
    )
    return IngestResult(
        data_lines.filter(col("fate") == LOADED).select(
            "tx_rowid", *TRANSACTION_FIELDS, "extra_columns", "file_name"
        ),
        data_lines.filter(_is_rejected()).select(_rejection_columns()),
    )


def get_rejected_archive_lines(archive: DataFrame) -> DataFrame:
    """Return the archived lines that a load rejects, with the reason and the leftmost invalid numeric column."""
    validated = _validate_archive_lines(archive, _parse_archive_headers(archive))
    # A filter would be pushed down below the parsing steps and re-evaluate them for every field it depends on.
    return validated.select(
        inline(when(_is_rejected(), array(struct(_rejection_columns()))))
    )


def audit_archive(archive: DataFrame) -> DataFrame:
    """Compare each archived export's header with the expected columns and count its lines by parse status."""
    layouts = _parse_archive_headers(archive)
    loaded_step = when(col("fate") == LOADED, col("step"))
    aggregates = {
        "total_lines": count("*"),
        "blank_lines": count_if(col("fate") == BLANK),
        "loaded_rows": count_if(col("fate") == LOADED),
        "rejected_lines": count_if(_is_rejected()),
        "min_step": F.min(loaded_step),
        "max_step": F.max(loaded_step),
    }
    file_stats = (
        _validate_archive_lines(archive, layouts)
        .groupBy("file_name")
        .agg(*[c.alias(name) for name, c in aggregates.items()])
    )
    expected = lit(list(TRANSACTION_FIELDS))
    header = coalesce("header", array())
    return layouts.join(file_stats, "left").select(
        "file_name",
        sort_array(array_except(expected, header)).alias("missing_columns"),
        sort_array(array_except(header, expected)).alias("extra_columns"),
        *aggregates,
    )


def _is_non_export_file() -> Column:
    has_known_column = coalesce_false(
        arrays_overlap("header", lit(list(TRANSACTION_FIELDS)))
    )
    return (
        ~has_known_column
        & (col("export") == col("path"))
        & ~col("file_name").rlike(r"(?i)\.csv\b")
    )


def _is_rejected() -> Column:
    return col("fate").isin(*REJECTION_REASONS)


def _rejection_columns() -> list[Column | str]:
    bad_column = when(col("fate") == BAD_NUMBER, col("bad_column")).alias("bad_column")
    return [
        "file_name",
        "line_no",
        col("fate").alias("reason"),
        bad_column,
        "line_text",
    ]


def _parse_archive_headers(archive: DataFrame) -> Lookup:
    non_blank_lines = archive.filter(~csv_fields.is_blank(col("line_text")))
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line_text", "line_no").alias("header_text"),
    )
    return Lookup(_with_header_layout(headers), ["file_name"])


def _validate_archive_lines(archive: DataFrame, layouts: Lookup) -> DataFrame:
    is_header = col("line_no") == col("header_line_no")
    return _parse_and_validate_lines(layouts.join(archive, "left")).withColumn(
        "fate", when(is_header, HEADER).otherwise(col("fate"))
    )


def _get_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file, with the first non-blank line of its export as the header."""
    non_blank_position = when(
        ~csv_fields.is_blank(col("line_text")), struct("block", "place")
    )
    part_files = lines.groupBy("path").agg(
        min_by("line_text", non_blank_position).alias("first_line")
    )
    export_window = Window.partitionBy("export").orderBy(*_part_file_order())
    headers = part_files.withColumn("export", export_key(col("path"))).select(
        "path",
        "export",
        export_name(col("path")).alias("file_name"),
        first("first_line", ignorenulls=True).over(export_window).alias("header_text"),
    )
    return headers.withColumn("part_id", monotonically_increasing_id())


def _part_file_order() -> list[Column]:
    """Order part files by path length, then path, because part numbers can exceed their zero padding."""
    return [length("path"), col("path")]


def _with_header_layout(headers: DataFrame) -> DataFrame:
    """Replace ``header_text`` with its column names and indexes. Duplicate names use the first occurrence."""
    header = col("header")

    def column_index(name: Column | str) -> Column:
        return (array_position(header, name) - 1).cast("int")

    indexes = {f"{name}_at": column_index(name) for name in TRANSACTION_FIELDS}
    extra_names = array_except(header, lit(list(TRANSACTION_FIELDS)))
    parsed = headers.withColumn(
        "header", csv_fields.header_names(col("header_text"))
    ).drop("header_text")
    extras = {
        "extra_names": extra_names,
        "extras_at": transform(extra_names, column_index),
    }
    return parsed.withColumns({"width": size(header), **indexes, **extras})


def _parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Add the typed columns, ``extra_columns``, ``bad_column`` and ``fate`` to lines joined with their layout.

    Spark copies rows before and after a projection with higher-order functions, so there is only one such
    projection, and the header and the field array are pruned before it.
    """
    line, fields = col("line_text"), col("fields")

    def get_field(index: Column | str) -> Column:
        return csv_fields.null_if_missing(get(fields, index))

    structural_status = (
        when(csv_fields.is_blank(line), BLANK)
        .when(fields.isNull(), BAD_QUOTING)
        .when(size(fields) > col("width"), TOO_MANY_FIELDS)
    )
    raw_values = {name: get_field(f"{name}_at") for name in TRANSACTION_FIELDS}
    numeric_values = {
        name: csv_fields.parse_number(col(name), data_type)
        for name, data_type in _NUMERIC_FIELDS.items()
    }
    # Null out the index of a missing field, so a null number with a non-null index indicates a parse failure.
    present_indexes = {
        f"{name}_at": when(all_not_null(name), col(f"{name}_at"))
        for name in _NUMERIC_FIELDS
    }
    extras = map_from_arrays("extra_names", transform("extras_at", get_field))
    typed = nullify_non_finite(
        lines.withColumn("fields", csv_fields.split_fields(line))
        .withColumns(
            {
                **raw_values,
                "fate": structural_status,
                "fields": when(size("extras_at") > 0, fields),
            }
        )
        .withColumns({**numeric_values, **present_indexes, "extra_columns": extras})
    )
    first_bad_index = least(
        *[when(isnull(name), col(f"{name}_at")) for name in _NUMERIC_FIELDS]
    )
    bad_column = coalesce(
        *[when(col(f"{name}_at") == col("bad_at"), name) for name in _NUMERIC_FIELDS]
    )
    status = coalesce(
        "fate", when(all_not_null("bad_at"), BAD_NUMBER).otherwise(LOADED)
    )
    return typed.withColumn("bad_at", first_bad_index).withColumns(
        {"fate": status, "bad_column": bad_column}
    )


def _compute_split_offsets(validated: DataFrame, part_files: DataFrame) -> DataFrame:
    """Return each split's header position and the offsets that convert positions to line numbers and row ids."""
    is_loaded = col("fate") == LOADED
    split_stats = validated.groupBy("part_id", "block").agg(
        count("*").alias("lines"),
        F.max("place").alias("last_place"),
        count_if(is_loaded).alias("loaded"),
        F.max(when(is_loaded, col("loaded_place"))).alias("last_loaded_place"),
        F.min(when(~col("fate").isin(BLANK, NOT_AN_EXPORT), col("place"))).alias(
            "first_filled"
        ),
        F.min(when(is_loaded, col("place"))).alias("first_loaded"),
    )
    export_window = Window.partitionBy("export").orderBy(*_part_file_order(), "block")
    # This unpartitioned window processes only one row per split, no more than Spark lists to plan the scan.
    global_window = Window.orderBy("file_name", "export", *_part_file_order(), "block")
    header_position = when(
        count("first_filled").over(export_window) == 1, col("first_filled")
    )
    data_row_count = col("loaded") - coalesce_false(
        col("header_place") == col("first_loaded")
    ).cast("long")
    return (
        split_stats.join(part_files, "part_id")
        .withColumn("header_place", header_position)
        .select(
            "part_id",
            "block",
            "file_name",
            "header_place",
            (F.sum("lines").over(export_window) - col("last_place")).alias(
                "line_shift"
            ),
            (
                F.sum(data_row_count).over(global_window) - col("last_loaded_place")
            ).alias("row_shift"),
        )
    )
