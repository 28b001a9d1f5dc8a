"""Binary search in an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, try_element_at, when


def with_count_below(
    df: DataFrame, name: str, value: Column, sorted_array: Column, max_length: int
) -> DataFrame:
    """Add the number of elements of an ascending array that are strictly less than ``value``.

    Each search step is one projection, which keeps the search in generated code; higher-order
    array functions are interpreted and scan every element.
    """
    count, target = col(name), col("_sought")
    df = df.withColumn("_sought", _add_optimizer_barrier(value)).withColumn(
        name, lit(0)
    )
    for power in reversed(range(max_length.bit_length())):
        probe_index = count + 2**power
        is_below = try_element_at(sorted_array, probe_index) < target
        df = df.withColumn(name, when(is_below, probe_index).otherwise(count))
    return df.withColumn(name, _add_optimizer_barrier(count)).drop("_sought")


def _add_optimizer_barrier(value: Column) -> Column:
    """Wrap the value in a generator, which Spark neither inlines nor pushes filters through.

    A filter on the search result would otherwise triple in size with every search step.
    """
    return explode(array(value))
