"""Tests for parsing CSV exports and loading them from disk. All malformed lines are synthetic."""

import csv
import functools
import gzip
import io
import itertools
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgersift import schemas
from ledgersift.functions import csv_fields
from ledgersift.operators.ingest import ingest_exports
from ledgersift.plans import stages
from ledgersift.sources import tables
from ledgersift.sources.exports import HiddenExportError, read_exports
from tests.helpers import configured, create_df, collect_unique_rows


def apply_to_lines(spark, column_fn, texts):
    lines_df = create_df(
        spark, [{"line_text": text} for text in texts], schemas.EXPORT_LINES
    ).repartition(2)
    return dict(
        collect_unique_rows(lines_df.select("line_text", column_fn(col("line_text"))))
    )


def reference_split_line(line):
    """Split a CSV line with a character-level state machine. Return None if the quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + char * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else tuple(fields)


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a",', repeat=length)
    ]
    assert apply_to_lines(spark, csv_fields.split_fields, lines) == {
        line: reference_split_line(line) for line in lines
    }


def test_large_quoted_field_round_trips(spark):
    fields = ("1", 'say "货款", ' * 50_000, "")
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    assert list(
        apply_to_lines(spark, csv_fields.split_fields, [buffer.getvalue()]).values()
    ) == [fields]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            schemas.DOUBLE,
            {
                "12.": 12.0,
                ".5": 0.5,
                " +12.50 ": 12.5,
                "2.5E+04": 25_000.0,
                "-1e-2": -0.01,
            },
            [
                "1,250.00",
                "12.50 cr",
                "inf",
                "Infinity",
                "12d",
                "0x1p3",
                "\t12",
                "１２",
                "1_000",
                ".",
                "1e",
                " ",
            ],
        ),
        (
            schemas.LONG,
            {
                "25.0": 25,
                "2.5e1": 25,
                " 007": 7,
                "-0.0": 0,
                "0e999": 0,
                "9223372036854775807.0": 2**63 - 1,
            },
            [
                "2.5",
                "25.0000000000000000000000001",
                "1e-1",
                "9223372036854775808",
                "1e999999999",
                "2 5",
            ],
        ),
        (
            schemas.INT,
            {"1.": 1, "-2147483648": -(2**31)},
            ["2147483648", "3e9", "true"],
        ),
    ],
    ids=["double", "long", "int"],
)
def test_parse_number_accepts_only_decimal_literals_that_fit_the_type(
    spark, data_type, accepted, refused
):
    parsed = apply_to_lines(
        spark,
        lambda text: csv_fields.parse_number(text, data_type),
        [*accepted, *refused],
    )
    assert parsed == accepted | dict.fromkeys(refused)


def test_parse_number_matches_grammar_for_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in itertools.product("10.e+- ", repeat=length)
    ]
    values = {text: Decimal(text) for text in texts if grammar.fullmatch(text)}
    doubles = {text: float(value) for text, value in values.items()}
    longs = {
        text: int(value)
        for text, value in values.items()
        if value == int(value) and abs(value) < 2**63
    }
    for data_type, expected in ((schemas.DOUBLE, doubles), (schemas.LONG, longs)):
        parse = functools.partial(csv_fields.parse_number, data_type=data_type)
        assert apply_to_lines(spark, parse, texts) == dict.fromkeys(texts) | expected


def test_header_names_are_trimmed_and_lowercased_including_non_ascii(spark):
    names = apply_to_lines(
        spark, csv_fields.header_names, ['\ufeff"NameOrig",\tGRÖSSE ,', ' "Step" ,type']
    )
    assert sorted(names.values()) == [("nameorig", "grösse", ""), ("step", "type")]


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_rows_are_numbered_in_file_order_across_splits(request, spark, tmp_path, joins):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    files = {
        "a.csv": (30, "\n", bytes),
        "b.csv": (1500, "\r\n", bytes),
        "c.csv.gz": (300, "\n", gzip.compress),
    }
    expected_memos, expected_rejected = [], set()
    for name, (size, line_ending, compress) in files.items():
        lines = [" " * 3000, "", "memo,step"]
        for line_no in range(4, size):
            lines.append(
                ""
                if line_no % 11 == 0
                else f"{name}:{line_no},{'1' if line_no % 7 else 'x'}"
            )
            if lines[-1].endswith("1"):
                expected_memos.append(f"{name}:{line_no}")
            elif lines[-1]:
                expected_rejected.add((name, line_no, "BAD_NUMBER", "step", lines[-1]))
        (tmp_path / name).write_bytes(compress(line_ending.join(lines).encode()))

    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_exports(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 10
        result = ingest_exports(lines)
    assert collect_unique_rows(result.transactions, "tx_rowid", "memo") == set(
        enumerate(expected_memos, 1)
    )
    assert collect_unique_rows(result.rejected) == expected_rejected


def test_extra_columns_are_stored(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        '\ufeff Step ,Channel,note,channel\n5,"a,pp",NA,ignored\n6', "utf-8"
    )
    with warehouse.update() as update:
        assert stages.load_exports(update, str(tmp_path / "in")) == {
            "tx_rows": 2,
            "rejected_lines": 0,
        }
    stored = dict(
        warehouse.read(tables.TRANSACTIONS).select("step", "extra_columns").collect()
    )
    assert stored == {
        5: {"channel": "a,pp", "note": None},
        6: {"channel": None, "note": None},
    }


@pytest.mark.parametrize(
    ("folder", "message"), [("absent", "does not exist"), ("", "is empty")]
)
def test_missing_or_empty_input_raises_descriptive_error(
    warehouse, tmp_path, folder, message
):
    with pytest.raises(FileNotFoundError, match=message), warehouse.update() as update:
        stages.load_exports(update, str(tmp_path / folder))


def test_hidden_export_raises_error_with_its_path(warehouse, tmp_path):
    (tmp_path / "in" / "week").mkdir(parents=True)
    for name in ("a.csv", "_SUCCESS", ".a.csv.crc", "week/_b.csv"):
        (tmp_path / "in" / name).write_text("step\n1\n")
    with pytest.raises(
        HiddenExportError, match=r"rename \S*/week/_b\.csv\.$"
    ), warehouse.update() as update:
        stages.load_exports(update, str(tmp_path / "in"))


def test_non_export_files_and_unsummable_amounts_are_reported(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("step,amount\n1,9e29\n2,1e30\n")
    (tmp_path / "in" / "notes.md").write_text("# Notes\n\nsent on Monday\n")
    with warehouse.update() as update:
        counts = stages.load_exports(update, str(tmp_path / "in"))
    assert counts == {"tx_rows": 2, "unsummable_amounts": 1, "rejected_lines": 2}
    rejected = collect_unique_rows(
        warehouse.read(tables.REJECTED_LINES), "file_name", "line_no", "reason"
    )
    assert rejected == {
        ("notes.md", 1, "NOT_AN_EXPORT"),
        ("notes.md", 3, "NOT_AN_EXPORT"),
    }
