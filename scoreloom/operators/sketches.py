"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from scoreloom.functions.numbers import MAX_LONG, difference, number
from scoreloom.functions.structs import make_struct
from scoreloom.functions.time import window_start
from scoreloom.operators.totals import explode_window_sizes, aggregate_scores
from scoreloom.storage.scratch import materialize

# The rank error of a quantile is at most 1 / accuracy of the row count.
_QUANTILE_ACCURACY = 5_000
# The theta sketch retains the 2**14 smallest hashes. Distinct counts are exact up to that many
# players and have a standard error of about 0.8% above it.
_SKETCH_LG_NOM_ENTRIES = 14


def estimate_delay_quantiles(
    events: DataFrame, window_ms: int, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of ``arrival_ms - ts_ms`` per arrival-time window.

    Each result is a delay observed in that window. The sketch uses doubles, so an estimate outside
    their exact integer range is replaced with an observed delay that rounds to it.
    """
    delays = events.select(
        window_start("arrival_ms", window_ms).alias("window_start"),
        difference("arrival_ms", "ts_ms").alias("delay"),
    )
    percentiles = percentile_approx(
        "delay", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    estimates = materialize(
        delays.groupBy("window_start").agg(
            count("*").alias("events"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        ),
        **{name: count_if(_may_be_rounded(name)) for name in quantiles},
    )
    result = estimates.frame
    for name in filter(estimates.metrics.get, quantiles):
        result = _snap_to_observed_values(result, name, delays, "delay", "window_start")
    return result


def _snap_to_observed_values(
    estimates: DataFrame, name: str, source_df: DataFrame, value_col: str, *keys: str
) -> DataFrame:
    """Replace each rounded estimate with the smallest value for its key that rounds to it."""
    rounded = coalesce(
        col(value_col).cast("double").try_cast("bigint"), number(MAX_LONG)
    )
    large_values = source_df.filter(_may_be_rounded(value_col))
    observed = large_values.groupBy(*keys, rounded.alias(name)).agg(
        F.min(value_col).alias("real")
    )
    joined = estimates.join(observed, [*keys, name], "left")
    return joined.withColumn(name, coalesce("real", name)).select(*estimates.columns)


def _may_be_rounded(name: str) -> Column:
    return ~col(name).between(1 - 2**53, 2**53 - 1)


def estimate_user_total_percentiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of the all-time user totals, and include the user count.

    Each result is an observed user total, even if it is too large for a double to hold exactly.
    """
    quantiles = [pct / 100 for pct in range(1, 100)]
    totals = aggregate_scores(events, "user_id")
    estimates = totals.agg(
        count("*").alias("players"),
        percentile_approx("score", quantiles, _QUANTILE_ACCURACY).alias("scores"),
    )
    percentiles = estimates.select(
        "players", posexplode("scores").alias("index", "score")
    )
    materialized = materialize(
        percentiles.select((col("index") + 1).alias("pct"), "players", "score"),
        huge=count_if(_may_be_rounded("score")),
    )
    if not materialized.metrics["huge"]:
        return materialized.frame
    return _snap_to_observed_values(materialized.frame, "score", totals, "score")


def estimate_active_players(
    events: DataFrame, window_sizes_ms: Sequence[int]
) -> DataFrame:
    """Compute the event count, score and approximate distinct ``players`` per window of each size.

    Only the smallest windows aggregate raw events. Larger sizes must be multiples of the smallest
    and merge its sketches. A theta sketch depends only on the set of players, so row order and
    duplicates do not affect the estimate; with ``hll_sketch_agg`` both would.
    """
    min_window_ms = min(window_sizes_ms)
    if any(window_ms % min_window_ms for window_ms in window_sizes_ms):
        raise ValueError(f"all of {window_sizes_ms} must be multiples of the shortest")
    base_windows = events.groupBy(
        window_start("ts_ms", min_window_ms).alias("start")
    ).agg(
        count("*").alias("events"),
        F.sum("score").alias("score"),
        theta_sketch_agg("user_id", _SKETCH_LG_NOM_ENTRIES).alias("players"),
    )
    merged_sketch = theta_union_agg("players", _SKETCH_LG_NOM_ENTRIES)
    return (
        explode_window_sizes(base_windows, "start", window_sizes_ms)
        .groupBy("window_ms", "window_start")
        .agg(
            F.sum("events").alias("events"),
            F.sum("score").alias("score"),
            theta_sketch_estimate(merged_sketch).alias("players"),
        )
    )


def find_hot_keys(events: DataFrame, min_share: float) -> DataFrame:
    """Return the users and teams with at least ``min_share`` of all events, and their counts.

    A frequent-items sketch yields at most a few hundred candidates, with no false negatives. Only
    the candidates are counted individually, so the long tail of other keys is never shuffled.
    """
    key_columns = {"user": "user_id", "team": "team_id"}
    candidates = events.stat.freqItems(
        list(key_columns.values()), min_share / 2
    ).first()
    keys = [
        make_struct(
            key_kind=lit(kind), key_id=when(col(column).isin(ids), number(column))
        )
        for (kind, column), ids in zip(key_columns.items(), candidates)
    ]
    counts = (
        events.select(inline(array(*keys)))
        .groupBy("key_kind", "key_id")
        .agg(count("*").alias("events"))
    )
    # Each key kind has one row per candidate, plus one row with a null id for all other keys.
    total = F.sum("events").over(Window.partitionBy("key_kind")).alias("total_events")
    is_hot = isnotnull("key_id") & (col("events") / col("total_events") >= min_share)
    return counts.select("key_kind", "key_id", total, "events").filter(is_hot)
