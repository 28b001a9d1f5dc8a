"""Window and trigger configuration. Each emission of a window's total is called a pane."""

from dataclasses import dataclass

from scoreloom.durations import (
    HOUR,
    MINUTE,
    SECOND,
    require_non_negative,
    require_positive,
)


@dataclass(frozen=True)
class PaneSpec:
    """A tumbling event-time window and its trigger settings.

    A window *closes* when an event from any team has a timestamp at or past its end, and *expires*
    when one is at least ``lateness_ms`` past its end. Events that arrive after expiry are dropped.

    Attributes:
        window_ms: Size of the epoch-aligned window.
        early_ms: Interval between EARLY panes, from a team's first event until the window closes.
            Zero disables them.
        late_ms: Interval between LATE panes, from the ON_TIME pane until the window expires.
            Zero disables them.
        lateness_ms: Allowed lateness past the end of the window, in event time.
        accumulating: Whether LATE panes include the score of the ON_TIME pane. No other pane
            ever resets the total.
    """

    window_ms: int
    early_ms: int = 0
    late_ms: int = 0
    lateness_ms: int = 0
    accumulating: bool = False

    def __post_init__(self) -> None:
        require_positive(window_ms=self.window_ms)
        require_non_negative(
            early_ms=self.early_ms, late_ms=self.late_ms, lateness_ms=self.lateness_ms
        )


# Settings used by the standard jobs.
TEAM_WINDOW_MS = 20 * SECOND
ALL_TIME_PERIOD_MS = 10 * MINUTE
SESSION_GAP_MS = 10 * MINUTE
FRESH_HOURLY = PaneSpec(
    window_ms=HOUR,
    early_ms=5 * MINUTE,
    late_ms=10 * MINUTE,
    lateness_ms=120 * MINUTE,
    accumulating=True,
)
