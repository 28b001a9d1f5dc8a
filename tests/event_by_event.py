"""A naive reference implementation of the pane rules that handles one event or timer at a time."""

from dataclasses import dataclass

from scoreloom import PaneSpec
from tests.samples import Event

PANE_FIELDS = (
    "team_id",
    "window_start",
    "pane_kind",
    "pane_index",
    "pane_time_ms",
    "score",
    "events",
    "first_user_id",
    "first_ts_ms",
)
TOTAL_FIELDS = (
    "team_id",
    "window_start",
    "score",
    "events",
    "first_user_id",
    "first_ts_ms",
)


@dataclass
class _TeamWindow:
    start: int
    first: Event
    timer_ms: int
    kept: list[int]
    shown_from: int = 0
    shown_until: int = 0
    index: int = 0
    closed: bool = False


class ReferencePaneModel:
    """Applies a pane spec to events in arrival order and records all emitted output."""

    def __init__(
        self, events: list[Event], spec: PaneSpec, *, input_ends: bool = True
    ) -> None:
        self.panes = []
        self.changes = []
        self.totals = []
        self.unreported = []
        self._spec = spec
        self._open = {}
        self._high_ms = float("-inf")
        for event in events:
            self._fire_timers_before(event.arrival_ms)
            self._take(event)
        if input_ends:
            for window in self._open.values():
                self._close(window, events[-1].arrival_ms)
                self._finalize(window)

    def _take(self, event: Event) -> None:
        spec, now_ms = self._spec, event.arrival_ms
        self._high_ms = max(self._high_ms, event.ts_ms)
        start = event.ts_ms // spec.window_ms * spec.window_ms
        if self._high_ms < start + spec.window_ms + spec.lateness_ms:
            new_window = _TeamWindow(start, event, now_ms + spec.early_ms, [])
            self._open.setdefault((event.team_id, start), new_window).kept.append(
                event.score
            )
        for key, window in list(self._open.items()):
            if self._high_ms >= window.start + spec.window_ms:
                self._close(window, now_ms)
            if self._high_ms >= window.start + spec.window_ms + spec.lateness_ms:
                self._finalize(self._open.pop(key))
                if unreported_scores := window.kept[window.shown_until :]:
                    self.unreported.append(
                        (*key, len(unreported_scores), sum(unreported_scores))
                    )

    def _fire_timers_before(self, now_ms: int) -> None:
        for window in self._open.values():
            period_ms = self._spec.late_ms if window.closed else self._spec.early_ms
            while period_ms and window.timer_ms < now_ms:
                window.index += 1
                self._fire(
                    window, "LATE" if window.closed else "EARLY", window.timer_ms
                )
                window.timer_ms += period_ms

    def _close(self, window: _TeamWindow, now_ms: int) -> None:
        if not window.closed:
            window.closed, window.index, window.timer_ms = (
                True,
                0,
                now_ms + self._spec.late_ms,
            )
            self._fire(window, "ON_TIME", now_ms)
            window.shown_from = 0 if self._spec.accumulating else len(window.kept)

    def _fire(self, window: _TeamWindow, kind: str, time_ms: int) -> None:
        scores = window.kept[window.shown_from :]
        new_scores = window.kept[window.shown_until :]
        window.shown_until = len(window.kept)
        pane_key = (window.first.team_id, window.start, kind, window.index, time_ms)
        pane = (
            *pane_key,
            sum(scores),
            len(scores),
            window.first.user_id,
            window.first.ts_ms,
        )
        if scores:
            self.panes.append(pane)
        if new_scores or kind == "ON_TIME":
            self.changes.append((*pane, sum(new_scores)))

    def _finalize(self, window: _TeamWindow) -> None:
        first, scores = window.first, window.kept
        self.totals.append(
            (
                first.team_id,
                window.start,
                sum(scores),
                len(scores),
                first.user_id,
                first.ts_ms,
            )
        )
