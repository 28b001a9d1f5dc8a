"""Text formatting for events and totals."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from scoreloom.functions.numbers import Number, number, wrap32

# Output record template; all four values are rendered as plain decimal integers.
RECORD_FORMAT = "User: {} Team: {} Score: {} Timestamp: {}"


def printed(
    user: Number = "user_id",
    team: Number = "team_id",
    score: Number = "score",
    time: Number = "ts_ms",
) -> Column:
    """Format the four values using ``RECORD_FORMAT``. Nulls are rendered as ``null``.

    Concatenation is several times faster than ``format_string`` and is locale-independent.
    """
    parts = []
    for label, value in zip(RECORD_FORMAT.split("{}"), (user, team, score, time)):
        parts += [lit(label), coalesce(number(value).cast("string"), lit("null"))]
    return concat(*parts)


def format_team_total(*, wrapped: bool = False) -> Column:
    """Format a team's total with the user and timestamp of its first event.

    If ``wrapped``, emulate 32-bit overflow for consumers that must match 32-bit arithmetic.
    """
    return printed(
        user="first_user_id", score=_display_score(wrapped), time="first_ts_ms"
    )


def format_user_total(*, wrapped: bool = False) -> Column:
    """Like `format_team_total`, but for a user's total, with the first event's team and time."""
    return printed(
        team="first_team_id", score=_display_score(wrapped), time="first_ts_ms"
    )


def _display_score(wrapped: bool) -> Column:
    return wrap32("score") if wrapped else col("score")
