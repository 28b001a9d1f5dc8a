"""PySpark score analytics for team games: totals, windows, and early, on-time and late panes."""

from scoreloom.pane_spec import FRESH_HOURLY, PaneSpec

__all__ = ["FRESH_HOURLY", "PaneSpec"]
