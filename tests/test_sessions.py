"""Sessions from events that arrive late, repeatedly and over restarts, against SQL over all events at once."""

from __future__ import annotations

import datetime
import random
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from claimlens.streaming.sessions import EVENT_SESSIONS_SQL, event_sessions, read_sessions, start_event_sessions
from compare import duck_rows, same_rows

COLUMNS = pa.schema(
    [("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("user_id", pa.int64())]
    + [("event_type", pa.string()), ("value", pa.float64()), ("props", pa.string())]
)


def test_late_and_repeated_events_over_restarts(spark):
    """Events made up for the test; many are exactly a gap apart, and each file repeats some of the others' rows."""
    rng = random.Random(1)
    begin = datetime.datetime(2024, 3, 30, 20)
    rows = []
    for i in range(600):
        at = begin + datetime.timedelta(minutes=rng.choice([10, 15]) * rng.randrange(250), microseconds=rng.choice([0, 0, 1]))
        user = rng.choice([1, 1, 1, 2, 3, 4, None])
        rows.append((rng.randrange(300), at if i % 40 else None, user, rng.choice(["view", None]), 0.5, None))
    rng.shuffle(rows)
    landing, out = (tempfile.mkdtemp(prefix=name, dir="/tmp") for name in ("landing-", "sessions-"))
    arrived: list[tuple] = []
    for part in range(3):
        late = rows[part * 200 : part * 200 + 200] + rng.choices(rows, k=40)
        arrived += late
        pq.write_table(pa.Table.from_pylist([dict(zip(COLUMNS.names, r)) for r in late], COLUMNS), f"{landing}/{part}.parquet")
        start_event_sessions(spark, landing, out, f"{out}/checkpoint").awaitTermination()
        con = duckdb.connect()
        con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{landing}/*.parquet')")
        found = [tuple(r) for r in read_sessions(spark, out).collect()]
        ok, why = same_rows(found, duck_rows(con, EVENT_SESSIONS_SQL))
        assert ok and len(found) > 20, why


def test_sessions_of_the_events_table(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{data_root}/odd/events.parquet')")
    found = [tuple(r) for r in event_sessions(spark, f"{data_root}/odd").collect()]
    ok, why = same_rows(found, duck_rows(con, EVENT_SESSIONS_SQL))
    assert ok, why
