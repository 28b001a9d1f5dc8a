"""Explode rows over an integer range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, sequence

from scoreloom.functions.numbers import Number, number
from scoreloom.session import shuffle_partitions

_CHUNK_SIZE = 1024


def explode_range(
    df: DataFrame, name: str, start: Number, end: Number, *, spread: bool = True
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, as column ``name``.

    Rows with an empty range are dropped. The range is exploded in chunks, so a very long one is
    never held in a single array.

    Args:
        spread: Repartition the chunks across all shuffle partitions first. Spark sizes tasks by
            their input, which here does not predict their output size.
    """
    bounded_df = df.withColumns({"_from": number(start), "_to": number(end)})
    chunks_df = bounded_df.filter(col("_from") <= col("_to")).withColumn(
        "_from", explode(sequence("_from", "_to", number(_CHUNK_SIZE)))
    )
    if spread:
        chunks_df = chunks_df.repartition(shuffle_partitions(df.sparkSession))
    values = sequence("_from", least(col("_from") + (_CHUNK_SIZE - 1), "_to"))
    return chunks_df.withColumn(name, explode(values)).drop("_from", "_to")
