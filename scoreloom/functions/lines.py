"""The grammar of a score line, ``user_id team_id score ts_ms``.

A line is four decimal integers, each with an optional sign and any number of leading zeros.
Exactly one ASCII white-space character stands between them. More may trail; none may lead.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_replace, size, split, when

from scoreloom.functions.structs import make_struct

# Field names in line order, mapped to their signed integer bit widths.
FIELD_BITS = {"user_id": 64, "team_id": 32, "score": 32, "ts_ms": 64}
# Field delimiter: space, tab, LF, VT, FF or CR.
SEPARATOR = r"\s"
# Error message for a line that does not have four fields.
UNKNOWN_FORMAT = "Unknown input format."

_SQL_TYPES = {32: "int", 64: "bigint"}
_ANY_INTEGER = r"[+-]?[0-9]++"


def is_valid(line: Column) -> Column:
    """Return whether the line is a valid score line; false for null.

    As a fast path, a single regex accepts lines whose values are clearly in range, which covers
    nearly all input. Only the remaining lines are split and cast to check for overflow.
    """
    matches_fast_path = _matches_field_patterns(
        line, map(_safe_integer_pattern, FIELD_BITS.values())
    )
    all_integers = _matches_field_patterns(line, [_ANY_INTEGER] * len(FIELD_BITS))
    all_in_range = reduce(
        and_, (value.isNotNull() for value in parse_fields(line).values())
    )
    return (
        when(matches_fast_path, True).when(all_integers, all_in_range).otherwise(False)
    )


def parse_fields(line: Column) -> dict[str, Column]:
    """Parse a valid line into four typed columns, keyed by field name."""
    tokens = split(line, SEPARATOR)
    return {
        name: get(tokens, index).try_cast(_SQL_TYPES[bits])
        for index, (name, bits) in enumerate(FIELD_BITS.items())
    }


def validation_error(line: Column) -> Column:
    """Return a ``(reason, field_no, message)`` error struct, or null for a valid line.

    The reason is ``null_line``, ``field_count``, or, for the first invalid field,
    ``not_integer`` or ``out_of_range``. Field numbers are 1-based.
    """
    # The lookbehind keeps matching linear on lines with long runs of internal whitespace.
    trimmed = regexp_replace(line, rf"(?<!{SEPARATOR}){SEPARATOR}++\z", "")
    tokens = split(trimmed, SEPARATOR)
    error = when(
        line.isNull(), _error_struct("null_line", None, "The line is missing.")
    ).when(
        size(tokens) != len(FIELD_BITS),
        _error_struct("field_count", None, UNKNOWN_FORMAT),
    )
    for field_no, (name, bits) in enumerate(FIELD_BITS.items(), start=1):
        token = get(tokens, field_no - 1)
        error = error.when(
            ~token.rlike(rf"\A{_ANY_INTEGER}\z"),
            _error_struct("not_integer", field_no, f"{name} is not an integer."),
        ).when(
            token.try_cast(_SQL_TYPES[bits]).isNull(),
            _error_struct(
                "out_of_range", field_no, f"{name} does not fit {bits} bits."
            ),
        )
    return error


def _matches_field_patterns(line: Column, patterns: Iterable[str]) -> Column:
    return line.rlike(rf"\A{SEPARATOR.join(patterns)}{SEPARATOR}*+\z")


def _safe_integer_pattern(bits: int) -> str:
    """Build a regex for integers with fewer digits or a lower first digit than the type's limit."""
    first_digit, *remaining_digits = str(2 ** (bits - 1))
    return f"[+-]?[0-{int(first_digit) - 1}]?[0-9]{{1,{len(remaining_digits)}}}+"


def _error_struct(reason: str, field_no: int | None, message: str) -> Column:
    return make_struct(reason=lit(reason), field_no=lit(field_no), message=lit(message))
