"""Parse raw lines into typed score events. Supports both batch and streaming DataFrames."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, raise_error, when

from scoreloom.functions.lines import validation_error, is_valid, parse_fields
from scoreloom.schema import SCORE_FIELDS


def parse_lines(
    lines: DataFrame, *, strict: bool = True, keep_gaps: bool = False
) -> DataFrame:
    """Replace the ``line`` column with the four score fields; other columns pass through.

    In strict mode an invalid line fails the job; otherwise it is dropped. Validation is a
    filter, so it runs regardless of which fields the query reads, even for a plain count.

    Args:
        keep_gaps: Emit a row of null fields for each dropped line, so lines can be counted.
    """
    line = col("line")
    predicate = is_valid(line)
    if strict:
        error_message = concat_ws(" Line: ", validation_error(line)["message"], line)
        predicate = when(predicate, True).otherwise(
            raise_error(error_message).cast("boolean")
        )
    if keep_gaps and not strict:
        valid_df = lines.withColumn("line", when(predicate, line))
    else:
        valid_df = lines.filter(predicate)
    return valid_df.withColumns(parse_fields(line)).drop("line")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_lines` rejects, with the columns from `with_parse_errors`."""
    return with_parse_errors(lines.filter(~is_valid(col("line"))))


def with_parse_errors(lines: DataFrame) -> DataFrame:
    """Add ``reason, field_no, message``, which are null for a valid line."""
    return lines.withColumn("fault", validation_error(col("line"))).select(
        *lines.columns, "fault.*"
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Return the typed events whose four score fields are all non-null.

    Unlike ``dropna``, plain null checks are pushed down to the scan.
    """
    return events.filter(reduce(and_, (col(name).isNotNull() for name in SCORE_FIELDS)))
