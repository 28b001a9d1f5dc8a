"""Validate manually entered trigger settings and run an operator under each of them."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get

from scoreloom.functions.numbers import number
from scoreloom.operators.history import History
from scoreloom.pane_spec import FRESH_HOURLY, PaneSpec

logger = logging.getLogger(__name__)

# Default values for null setting fields.
_SETTING_DEFAULTS = {
    "window_ms": 0,
    "early_ms": 0,
    "late_ms": 0,
    "lateness_ms": 0,
    "accumulating": False,
}
_SETTINGS_PER_PASS = 32


@dataclass(frozen=True)
class TriggerSettings:
    """Settings keyed by ``setting_id``: specs for valid ones, error messages for invalid ones."""

    accepted: dict[int, PaneSpec]
    rejected: dict[int, str]

    @classmethod
    def of_table(cls, settings: DataFrame) -> "TriggerSettings":
        """Apply the defaults, validate each row, and log a warning for every rejected one.

        Settings are manually entered configuration and become literals in the query plan.
        """
        accepted, rejected = {}, {}
        for row in settings.fillna(_SETTING_DEFAULTS).toLocalIterator():
            try:
                accepted[row.setting_id] = PaneSpec(
                    **{name: row[name] for name in _SETTING_DEFAULTS}
                )
            except ValueError as error:
                rejected[row.setting_id] = str(error)
                logger.warning(
                    "trigger setting %d is rejected: %s", row.setting_id, error
                )
        return cls(accepted, rejected)

    @property
    def accumulating(self) -> dict[int, PaneSpec]:
        return {
            setting_id: spec
            for setting_id, spec in self.accepted.items()
            if spec.accumulating
        }


def apply_per_setting(
    events: DataFrame,
    specs: Mapping[int, PaneSpec],
    operator: Callable[[History], DataFrame],
) -> DataFrame:
    """Run the operator for all specs, replacing ``spec_no`` with ``setting_id`` in the result.

    Specs are processed in batches of a few dozen that share their passes over the events.
    """

    def run_batch(batch: dict[int, PaneSpec], source_df: DataFrame) -> DataFrame:
        result_df = operator(History.of_events(source_df, *batch.values()))
        setting_id = get(array(*map(number, batch)), "spec_no").alias("setting_id")
        return result_df.select(setting_id, *result_df.drop("spec_no").columns)

    if not specs:
        # Use an arbitrary spec to derive the schema of the empty result.
        return run_batch({0: FRESH_HOURLY}, events.limit(0)).limit(0)
    batches = map(dict, batched(specs.items(), _SETTINGS_PER_PASS))
    return reduce(
        DataFrame.unionByName, [run_batch(batch, events) for batch in batches]
    )
