"""Deduplicate events that the queue delivered more than once.

For each ``event_id``, one row with the earliest arrival is kept as the original. All other rows
are duplicates, even if their values differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from scoreloom.functions.numbers import sum_where
from scoreloom.functions.time import window_start


def first_delivery_aggs(*columns: str) -> list[Column]:
    """Return aggregates that select the given columns from each ``event_id``'s first delivery.

    Deliveries with the same id and arrival time are identical, so ties give consistent values.
    """
    return [min_by(name, "arrival_ms").alias(name) for name in columns]


def team_scores_with_duplicates(events: DataFrame, window_ms: int) -> DataFrame:
    """Aggregate scores per team and window, with and without deduplication.

    ``score`` excludes duplicates, ``raw_score`` includes them, and ``repeats`` counts them.
    """
    columns = ["team_id", "window_start", "score"]
    deliveries = events.withColumn("window_start", window_start("ts_ms", window_ms))
    deduplicated_df = deliveries.groupBy("event_id").agg(*first_delivery_aggs(*columns))
    combined_df = deliveries.select(*columns, lit(False).alias("original")).union(
        deduplicated_df.select(*columns, lit(True))
    )
    is_original = col("original")
    return combined_df.groupBy("team_id", "window_start").agg(
        sum_where(is_original, "score").alias("score"),
        sum_where(~is_original, "score").alias("raw_score"),
        F.sum(when(is_original, -1).otherwise(1)).alias("repeats"),
    )
