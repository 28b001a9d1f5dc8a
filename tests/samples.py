"""Small synthetic test datasets and helpers for loading them into Spark."""

import random
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from scoreloom.durations import HOUR, MINUTE
from scoreloom.schema import TABLE_SCHEMAS

MIN_INT, MAX_INT = -(2**31), 2**31 - 1
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "BIGINT": "int64",
    "INT": "int32",
    "STRING": "string",
    "BOOLEAN": "bool",
}

# Synthetic log lines that are deliberately malformed.
MALFORMED_LINES = [
    "",
    "  ",
    " 1 2 3 4",
    "1  2 3",
    "1,2,3,4",
    "1 2 3.5 4",
    "1 2 3 4\N{LINE SEPARATOR}",
    "1 2147483648 x 4",
    "1 2 3 9223372036854775808",
    "1 2 3 4 " * 500,
]


class Event(NamedTuple):
    event_id: int
    user_id: int
    team_id: int
    score: int
    ts_ms: int
    arrival_ms: int


def make_event(
    user_id, score, *, event_id=0, team_id=1, ts_ms=0, arrival_ms=0
) -> Event:
    return Event(event_id, user_id, team_id, score, ts_ms, arrival_ms)


def generate_random_events(
    seed: int, count: int, tick_ms: int = 1, ticks: int = 200
) -> list[Event]:
    """Generate events in arrival order, with coarse-grained timestamps around the epoch.

    The granularity makes arrivals tie with each other and with trigger firings, and puts event
    times on window boundaries. Includes exact duplicates, late redeliveries, event times ahead
    of arrival (clock skew) and one hot user with about a third of the events.
    """
    rng = random.Random(seed)
    events = []
    for event_id in rng.sample(range(-count, count), count):
        arrival_tick = rng.randrange(-ticks // 4, 3 * ticks // 4)
        delays = [0, 1, rng.randrange(10), rng.randrange(45), -14]
        delay = rng.choices(delays, [50, 20, 20, 15, 1])[0]
        user = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        event = Event(
            event_id=event_id,
            user_id={1: MIN_LONG, 2: MAX_LONG}.get(user, user),
            team_id=rng.choices([user % 12, MIN_INT, MAX_INT], [30, 1, 1])[0],
            score=rng.choices([rng.randrange(-3, 9), MAX_INT, MIN_INT], [60, 2, 1])[0],
            ts_ms=(arrival_tick - delay) * tick_ms - rng.choice([0, 0, 1]),
            arrival_ms=arrival_tick * tick_ms,
        )
        events += [event] * rng.choices([1, 2, 3], [20, 2, 1])[0]
        if rng.random() < 0.05:
            redelivery_ms = event.arrival_ms + rng.randrange(1, ticks // 2) * tick_ms
            events.append(event._replace(arrival_ms=redelivery_ms, user_id=5, score=7))
    return sorted(events, key=lambda event: (event.arrival_ms, event.event_id))


def line_of(event: Event) -> str:
    return f"{event.user_id} {event.team_id} {event.score} {event.ts_ms}"


def create_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows: list[tuple], table_name: str = "score_events"):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples for comparison with `sort_rows(expected)`."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> None:
    """Write all tables with edge-case rows in random order.

    Covers nulls, duplicates, extreme values and timestamps before and after the Unix epoch.
    """
    rng = random.Random(0)
    events = generate_random_events(seed=1, count=900, tick_ms=5 * MINUTE, ticks=400)
    events += [events[300]] * 400
    events += [
        event._replace(
            event_id=10_000 + index, **{rng.choice(Event._fields[1:5]): None}
        )
        for index, event in enumerate(events[::30])
    ]
    # An incomplete first delivery must not cause the complete one to be treated as a duplicate.
    events.append(
        events[500]._replace(arrival_ms=events[500].arrival_ms - 1, score=None)
    )

    def format_noisy_line(event: Event) -> str:
        line = line_of(event).replace(" ", rng.choice(" \t\v\f\r"))
        return line + rng.choice(["", "", "\r", " \t "])

    source_events = generate_random_events(
        seed=2, count=500, tick_ms=5 * MINUTE, ticks=400
    )
    feed = [(event.arrival_ms, format_noisy_line(event)) for event in source_events]
    feed += [
        (rng.choice(source_events).arrival_ms, line)
        for line in [None, *MALFORMED_LINES]
    ]
    rng.shuffle(feed)
    log = [
        (
            rng.choice(["a.log", "A.log", "a.log ", "", "b/c=d.log"]),
            format_noisy_line(e),
        )
        for e in source_events
    ]
    for line in MALFORMED_LINES:
        log.insert(
            rng.randrange(len(log)), (rng.choice(["a.log", "", "all-broken.log"]), line)
        )

    tables = {
        "score_events": events,
        "score_feed": [(3 * index - 50, *row) for index, row in enumerate(feed)],
        "score_log": [(3 * index - 50, *row) for index, row in enumerate(log)],
        "opening_totals": [(0, None, MAX_INT, None), (3, 1, -5, 9), (999, 2, 0, -1)],
        "trigger_settings": [
            (1, HOUR, 5 * MINUTE, 10 * MINUTE, 2 * HOUR, True),
            (2, HOUR, 7 * MINUTE, 5 * MINUTE, 95 * MINUTE, None),
            (-3, 25 * MINUTE, None, 5 * MINUTE, 40 * MINUTE + 1, True),
            (4, 1, 0, None, None, False),
            (5, HOUR, -1, 0, 0, True),
            (6, None, 1, 1, 1, True),
            (7, 0, 1, 1, 1, True),
        ],
    }
    write_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


class StreamInputDir:
    """Input directory for a streaming query under test, populated one file at a time."""

    def __init__(self, parent: Path) -> None:
        self._folder = parent / "inbox"
        self._folder.mkdir()
        self.path = str(self._folder)

    def add_rows(self, rows: list[tuple], table_name: str = "score_events") -> None:
        self._add(
            lambda file: pq.write_table(create_arrow_table(table_name, rows), file)
        )

    def add_lines(self, *lines: str) -> None:
        self._add(
            lambda file: file.write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
        )

    def _add(self, write_file) -> None:
        name = f"part-{len(list(self._folder.iterdir()))}"
        temp_path = self._folder / f".{name}"
        write_file(temp_path)
        temp_path.rename(self._folder / name)
