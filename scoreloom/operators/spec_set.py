"""Evaluate multiple pane specs in a single query plan."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, get, lit, sequence

from scoreloom.functions.time import window_start
from scoreloom.pane_spec import PaneSpec


class SpecSet:
    """Pane spec settings as column expressions, looked up by each row's zero-based ``spec_no``.

    A setting shared by all specs becomes a literal, so a single spec adds no overhead.
    """

    def __init__(self, *specs: PaneSpec) -> None:
        if not specs:
            raise ValueError("at least one pane spec is needed")
        self._specs = specs

    def __len__(self) -> int:
        return len(self._specs)

    def __iter__(self) -> Iterator[PaneSpec]:
        return iter(self._specs)

    def assign_windows(self, df: DataFrame) -> DataFrame:
        """Replicate each row per spec, adding ``spec_no`` and the ``window_start`` of ``ts_ms``."""
        spec_numbers = sequence(lit(0), lit(len(self) - 1))
        df = df.withColumn(
            "spec_no", explode(spec_numbers) if len(self) > 1 else lit(0)
        )
        return df.withColumn("window_start", window_start("ts_ms", self.window_ms))

    @property
    def window_ms(self) -> Column:
        return self._column("window_ms", "bigint")

    @property
    def early_ms(self) -> Column:
        return self._column("early_ms", "bigint")

    @property
    def late_ms(self) -> Column:
        return self._column("late_ms", "bigint")

    @property
    def lateness_ms(self) -> Column:
        return self._column("lateness_ms", "bigint")

    @property
    def accumulating(self) -> Column:
        return self._column("accumulating", "boolean")

    def _column(self, field: str, sql_type: str) -> Column:
        values = [getattr(spec, field) for spec in self]
        if len(set(values)) == 1:
            return lit(values[0]).cast(sql_type)
        return get(lit(values), "spec_no").cast(sql_type)
