"""Tests for log line parsing in strict, lenient and quarantine modes. All lines are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from scoreloom.operators.parsing import get_invalid_lines, parse_lines
from scoreloom.sources.files import read_lines, read_log
from scoreloom.sources.replay import restore_log_files
from tests.samples import (
    MAX_INT,
    MAX_LONG,
    MIN_INT,
    MIN_LONG,
    sort_rows,
    collect_sorted_rows,
)

VALID_LINES = {
    "1 2 3 4": (1, 2, 3, 4),
    "1\t2\v3\f4": (1, 2, 3, 4),
    "1\r2\n3 4 \t\r": (1, 2, 3, 4),
    "+1 -2 007 -0": (1, -2, 7, 0),
    f"{'0' * 5000}1 2 3 4{' ' * 5000}": (1, 2, 3, 4),
    f"{MAX_LONG} {MAX_INT} {MIN_INT} {MIN_LONG}": (
        MAX_LONG,
        MAX_INT,
        MIN_INT,
        MIN_LONG,
    ),
}
INVALID_LINES = {
    None: ("null_line", None),
    "": ("field_count", None),
    "   ": ("field_count", None),
    " 1 2 3 4": ("field_count", None),
    "1  2 3 4": ("field_count", None),
    "1 2 3": ("field_count", None),
    "1 2 3 4 5": ("field_count", None),
    "1,2,3,4": ("field_count", None),
    "1\N{NO-BREAK SPACE}2 3 4": ("field_count", None),
    f"1{' ' * 100_000}2": ("field_count", None),
    " 2 3 4": ("not_integer", 1),
    "1  3 4": ("not_integer", 2),
    "1 2 1.5 4": ("not_integer", 3),
    "1 2 1e3 4": ("not_integer", 3),
    "1 2 +-3 4": ("not_integer", 3),
    "1 2 - 4": ("not_integer", 3),
    "1 2 \x015 4": ("not_integer", 3),
    "1 2 \N{ARABIC-INDIC DIGIT THREE} 4": ("not_integer", 3),
    "1 2 3 5L": ("not_integer", 4),
    "1 2 3 4\N{LINE SEPARATOR}": ("not_integer", 4),
    "1 2 3 4\x85": ("not_integer", 4),
    f"{MAX_LONG + 1} x 3 4": ("out_of_range", 1),
    f"1 {MIN_INT - 1} 3 4": ("out_of_range", 2),
    f"1 2 {MAX_INT + 1} 4": ("out_of_range", 3),
    f"1 2 3 {MIN_LONG - 1}": ("out_of_range", 4),
}


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        [(line, line) for line in lines], "text STRING, line STRING"
    )


def test_lenient_parsing_keeps_only_valid_lines(spark):
    parsed_df = parse_lines(
        create_lines_df(spark, [*VALID_LINES, *INVALID_LINES]), strict=False
    )
    assert {row[0]: tuple(row[1:]) for row in parsed_df.collect()} == VALID_LINES


def test_invalid_lines_report_leftmost_error(spark):
    invalid_rows = get_invalid_lines(
        create_lines_df(spark, [*VALID_LINES, *INVALID_LINES])
    ).collect()
    assert {
        row.line: (row.reason, row.field_no) for row in invalid_rows
    } == INVALID_LINES


def test_range_check_near_integer_limits_at_every_digit_position(spark):
    rng = random.Random(0)
    bit_widths = (64, 32, 32, 64)
    lines = []
    for _ in range(3000):
        values, field = [1, 2, 3, 4], rng.randrange(4)
        max_offset = 10 ** rng.randrange(20 if bit_widths[field] == 64 else 11)
        values[field] = rng.choice([-1, 1]) * 2 ** (
            bit_widths[field] - 1
        ) + rng.randint(-max_offset, max_offset)
        lines.append(
            " ".join(f"{v:{rng.choice('+-')}0{rng.randrange(25)}d}" for v in values)
        )

    def is_in_range(line):
        return all(
            -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
            for v, bits in zip(line.split(), bit_widths)
        )

    expected = [(line, *map(int, line.split())) for line in lines if is_in_range(line)]
    assert 1000 < len(expected) < 2000
    assert collect_sorted_rows(
        parse_lines(create_lines_df(spark, lines), strict=False)
    ) == sort_rows(expected)


def test_strict_parsing_accepts_valid_lines(spark):
    assert parse_lines(create_lines_df(spark, VALID_LINES)).count() == len(VALID_LINES)


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("1 2 3", "Unknown input format. Line: 1 2 3"),
        ("1 2 3 soon", "ts_ms is not an integer."),
        ("1 3000000000 3 4", "team_id does not fit 32 bits."),
        (None, "The line is missing."),
    ],
)
def test_strict_parsing_fails_even_if_no_field_is_read(spark, line, message):
    with pytest.raises(PySparkException, match=re.escape(message)):
        parse_lines(create_lines_df(spark, ["1 2 3 4", line])).count()


def test_read_lines_splits_only_on_line_feed(spark, tmp_path):
    log_path = tmp_path / "scores.log"
    log_path.write_bytes(b"1\r2 3 4\r\n\n5 6 7 8")
    lines = collect_sorted_rows(read_lines(spark, str(log_path)), "line")
    assert lines == [("",), ("1\r2 3 4\r",), ("5 6 7 8",)]


def test_line_ids_increase_within_files_split_across_partitions(spark, inbox):
    lines_per_file = [
        [f"{file_no} 1 1 {n}" for n in range(count)]
        for file_no, count in enumerate([3000, 5, 700])
    ]
    for lines in lines_per_file:
        inbox.add_lines(*lines)
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    small_partition_session.conf.set("spark.sql.files.openCostInBytes", 0)
    rows = collect_sorted_rows(
        read_log(small_partition_session, inbox.path), "file_name", "line_id", "line"
    )
    assert [line for *_, line in rows] == [
        line for lines in lines_per_file for line in lines
    ]
    assert len({row[:2] for row in rows}) == len(rows)


def test_archived_lines_round_trip_through_text_files(spark):
    bom_lines = ["\N{BYTE ORDER MARK}1 2 3 4", "\N{BYTE ORDER MARK}"] * 20
    lines = [
        *bom_lines,
        *VALID_LINES,
        *(line for line in INVALID_LINES if line is not None),
    ]
    lines = [line for line in lines if "\n" not in line]
    restored_df = read_lines(spark, restore_log_files(create_lines_df(spark, lines)))
    assert sorted(row.line for row in restored_df.collect()) == sorted(lines)
