"""All file contents in these tests are synthetic, and some are deliberately malformed."""

import csv
import gzip
import re
from itertools import product

import pytest
from riskloom.plans.reporting import write_report_from_deliveries
from riskloom.schema import DELIVERY_SCHEMA
from riskloom.sources.text_files import read_lines
from tests.support import INF, START_TIME, settings, table, to_sorted_tuples

CSV_LINE_CASES = {
    "a,,b,": ["a", "", "b", ""],
    '"a,b","",c,"""d"""': ["a,b", "", "c", '"d"'],
    '\ufeff"a", b': ["a", " b"],
    '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    'a"b': None,
    ' "a"': None,
    '"a"b': None,
    '"a""': None,
}
NUMERIC_CASES = {
    "1": 1.0,
    " +.5 ": 0.5,
    "2.": 2.0,
    "-1E2": -100.0,
    "1e999": INF,
    "-iNf": -INF,
    "+Infinity": INF,
}
MISSING_VALUES = ["", "  ", "NA", "n/a", "NaN", " null ", None]
NON_NUMERIC_VALUES = [
    "4.5d",
    "$8.00",
    "1,5",
    "0x1p3",
    "1\t",
    "-nan",
    ".",
    "e5",
    "1e",
    "١٢",
    "None",
    "1 2",
]


def test_read_lines_preserves_line_numbers_across_partitions(spark, tmp_path):
    input_dir = tmp_path / "in box+1"
    (input_dir / "march").mkdir(parents=True)
    large_file_lines = [
        "" if line_number % 7 == 0 else f"line {line_number}"
        for line_number in range(3_000)
    ]
    (input_dir / "march" / "a+b 100%.csv").write_text("\r\n".join(large_file_lines))
    (input_dir / "short.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(input_dir))
    assert to_sorted_tuples(lines_df) == [
        *(
            ("march/a+b 100%.csv", line_number, text)
            for line_number, text in enumerate(large_file_lines)
        ),
        ("short.csv.gz", 0, "one"),
        ("short.csv.gz", 1, "two"),
    ]
    assert to_sorted_tuples(read_lines(spark, str(input_dir / "short.csv.gz")))[0] == (
        "short.csv.gz",
        0,
        "one",
    )


def test_part_files_are_concatenated_in_filename_order(spark, tmp_path):
    parts_dir = tmp_path / "year.csv.pieces"
    parts_dir.mkdir()
    (parts_dir / "2.gz").write_bytes(gzip.compress(b"three\nfour\n"))
    (parts_dir / "1").write_text("one\ntwo")
    expected = [
        ("year.csv.pieces", *line)
        for line in enumerate(["one", "two", "three", "four"])
    ]
    assert (
        to_sorted_tuples(read_lines(spark, str(tmp_path)))
        == to_sorted_tuples(read_lines(spark, str(parts_dir)))
        == expected
    )


def test_decision_report_preserves_memos_and_overwrites_previous_output(
    spark, tmp_path
):
    memos = [
        "a, b",
        'said "no"',
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        " padded ",
        "a\\",
        "#深夜",
    ]
    memos_df = table(spark, list(enumerate(memos))[::-1], "row_id bigint, memo string")
    deliveries_df = table(
        spark, [(1, 0.8, START_TIME), (2, 1.5, START_TIME)], DELIVERY_SCHEMA
    )
    for _ in range(2):
        write_report_from_deliveries(memos_df, deliveries_df, str(tmp_path))

    report_rows = []
    for part_file in sorted(tmp_path.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            report_rows += csv.DictReader(file)
    assert [row["memo"] for row in report_rows] == memos
    assert [row["status"] for row in report_rows[:3]] == ["", "Blocked", ""]
