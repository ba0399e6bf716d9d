"""Tests for reading CSV dumps. All malformed lines are synthetic."""

import gzip
import random
from decimal import Decimal
from itertools import product

import pytest

from tests.support.brute_force import MalformedLineError, parse_line
from tests.support.compare import assert_rows_equal
from tests.support.rows import HEADER, to_csv_line, record, values, write_dump
from tiffin.schema import HISTORY
from tiffin.sources.dumps import read_records, read_weekly_csv

SAMPLE_ROW = record(1)


def test_parses_quotes_nulls_and_numeric_edge_cases(spark, tmp_path):
    cases = [
        ("address", '"1 Quay St, ""Blue"" Door"', '1 Quay St, "Blue" Door'),
        ("address", r"\N", None),
        ("address", "", None),
        ("address", r'"\N"', r"\N"),
        ("address", '""', ""),
        ("address", ' 6" sub\r\\ ', ' 6" sub\r\\ '),
        ("address", f'"{"long, " * 50_000}"', "long, " * 50_000),
        ("order_cost", '"+007"', 7),
        ("order_id", str(-(2**63)), -(2**63)),
        ("latitude", "-1.000000005", Decimal("-1.00000001")),
        ("restaurant_rating", "9.94", Decimal("9.9")),
    ]
    lines = [to_csv_line(SAMPLE_ROW, **{column: raw}) for column, raw, _ in cases]
    path = write_dump(tmp_path / "a.csv", lines, line_end="\r\n")
    records = (
        read_weekly_csv(spark, path).records.orderBy("line_id").select(*HISTORY.columns)
    )
    assert_rows_equal(
        records,
        values(HISTORY, [SAMPLE_ROW | {c: value} for c, _, value in cases]),
        ordered=True,
    )


def test_quarantines_malformed_lines_without_affecting_adjacent_lines(spark, tmp_path):
    cases = [
        (to_csv_line(SAMPLE_ROW, restaurant_rating='"3.0'), "quoting", None),
        (to_csv_line(SAMPLE_ROW, locality='"Old" Town'), "quoting", None),
        (to_csv_line(SAMPLE_ROW) + ",", "field_count", None),
        (to_csv_line(SAMPLE_ROW).partition(",")[2], "field_count", None),
        (" ", "field_count", None),
        (
            to_csv_line(SAMPLE_ROW, order_cost="1e3", discount="x"),
            "bad_number",
            "order_cost",
        ),
        (to_csv_line(SAMPLE_ROW, discount=" 5"), "bad_number", "discount"),
        (to_csv_line(SAMPLE_ROW, discount=str(2**31)), "bad_number", "discount"),
        (
            to_csv_line(SAMPLE_ROW, restaurant_rating="9.95"),
            "bad_number",
            "restaurant_rating",
        ),
        (HEADER, "bad_number", "week_number"),
    ]
    lines = [line for text, *_ in cases for line in (text, SAMPLE_ROW, "")]
    dump = read_weekly_csv(spark, write_dump(tmp_path / "a.csv", lines))
    expected = [
        ("a.csv", 2 + 3 * n, *error, text) for n, (text, *error) in enumerate(cases)
    ]
    assert_rows_equal(dump.malformed, expected)
    assert dump.records.count() == len(cases)


def randomly_damaged_lines() -> list[str]:
    rng = random.Random(0)

    def generate_corrupt_line() -> str:
        line = to_csv_line(SAMPLE_ROW)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(line) + 1)
            noise = rng.choice(
                ['"', '""', ",", ".", "-", "9", " ", r"\N", "\r", "٣", "🍜", ""]
            )
            line = line[:start] + noise + line[start + rng.randint(0, 2) :]
        return line

    return [generate_corrupt_line() for _ in range(5000)]


def lines_with_every_short_field() -> list[str]:
    """Enumerate short field values to cover edge cases in both Spark's parser and the strict parser."""
    alphabets = {'", a': 7, '",\\N #\t\r\0\x85\u2028\ufeff\uffff': 4}
    return [
        to_csv_line(SAMPLE_ROW, cuisines="".join(chars))
        for alphabet, max_length in alphabets.items()
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize(
    "make_lines", [randomly_damaged_lines, lines_with_every_short_field]
)
def test_parsing_matches_reference_parser(spark, tmp_path, make_lines):
    lines = make_lines()
    expected_records, expected_malformed = [], []
    for line_no, line in enumerate(lines, 2):
        try:
            expected_records.append(("a.csv", line_no, 1, *parse_line(line).values()))
        except MalformedLineError as error:
            expected_malformed.append(("a.csv", line_no, *error.args, line))

    dump = read_weekly_csv(spark, write_dump(tmp_path / "a.csv", lines), week=1)
    assert min(len(expected_records), len(expected_malformed)) > 500
    assert_rows_equal(dump.records, expected_records)
    assert_rows_equal(dump.malformed, expected_malformed)


def test_numbers_lines_per_file_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    dump_dir = tmp_path / "dumps [new] 100%"
    write_dump(dump_dir / "b+é week-3.csv", map(record, range(202, 402)))
    write_dump(dump_dir / "a" / "Week=12" / "part.csv", map(record, range(2, 201)))

    records = read_weekly_csv(spark, str(dump_dir)).records
    assert records.filter("line_id != order_id").isEmpty()
    assert_rows_equal(
        records.groupBy("file_name", "file_week").count(),
        [("a/Week=12/part.csv", 12, 199), ("b+é week-3.csv", 3, 200)],
    )


def test_reads_gzipped_dump_with_bom_and_no_trailing_newline(spark, tmp_path):
    path = tmp_path / "week-2.csv.gz"
    path.write_bytes(gzip.compress(f"﻿{HEADER}\n{to_csv_line(SAMPLE_ROW)}".encode()))
    assert_rows_equal(
        read_weekly_csv(spark, str(path)).records,
        [(path.name, 2, 2, *SAMPLE_ROW.values())],
    )


def test_dated_records_rejects_file_without_week(spark, tmp_path):
    dump = read_weekly_csv(spark, write_dump(tmp_path / "orders.csv", [SAMPLE_ROW]))
    with pytest.raises(ValueError, match="orders.csv"):
        dump.dated_records()


@pytest.mark.parametrize("header", [HEADER, "", to_csv_line(SAMPLE_ROW)])
def test_read_records_always_skips_first_line(spark, tmp_path, header):
    lines = [
        header,
        to_csv_line(SAMPLE_ROW),
        "",
        HEADER,
        "1,cut",
        to_csv_line(record(2)) + "\r",
    ]
    (tmp_path / "dump.csv").write_text("\n".join(lines))
    expected = [("dump.csv", *row) for row in values(HISTORY, [SAMPLE_ROW, record(2)])]
    assert_rows_equal(read_records(spark, str(tmp_path)), expected)


def test_file_week_falls_back_to_input_directory_name(spark, tmp_path):
    dump_dir = tmp_path / "week=18"
    write_dump(dump_dir / "orders.csv", [record(1)])
    write_dump(dump_dir / "late_week-17.csv", [record(2)])
    records = read_weekly_csv(spark, str(dump_dir)).records
    assert_rows_equal(records.select("order_id", "file_week"), [(1, 18), (2, 17)])


def test_rejects_hidden_dump_that_spark_would_skip(spark, tmp_path):
    write_dump(tmp_path / "orders.csv", [record(1)])
    (tmp_path / "_SUCCESS").touch()
    assert read_weekly_csv(spark, str(tmp_path)).records.count() == 1
    hidden_path = write_dump(tmp_path / "more" / "_orders.csv", [record(2)])
    for path in (hidden_path, str(tmp_path)):
        with pytest.raises(ValueError, match="rename"):
            read_weekly_csv(spark, path)
