"""Next and previous events per key, across time-bucket edges and with one
key holding most rows, against a plain sorted scan."""

import datetime as dt
import random

from tally.operators.sequence import next_later_time, previous_in_key

T0 = dt.datetime(2024, 1, 1)


def _rows(seed=4, n=800):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        ts = T0 + dt.timedelta(seconds=rng.randint(0, 5 * 3600))  # spans several hour buckets; repeats happen
        rows.append((i, key, ts, float(i)))
    return rows


def test_next_later_time_equals_sorted_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp, v double")
    got = {r["id"]: r["nxt"] for r in next_later_time(df, ["k"], "ts", "nxt", bucket_seconds=600).collect()}
    for i, k, ts, _ in rows:
        later = [t for _, k2, t, _ in rows if k2 == k and t > ts]
        assert got[i] == (min(later) if later else None)


def test_previous_in_key_equals_sorted_scan(spark):
    rows = {}
    for _, k, ts, v in _rows(7):
        rows[(k, ts)] = v  # one row per (key, instant), as the operator expects
    data = [(k, ts, v) for (k, ts), v in rows.items()]
    df = spark.createDataFrame(data, "k string, ts timestamp, v double")
    got = {(r["k"], r["ts"]): r["prev"] for r in previous_in_key(df, ["k"], "ts", "v", "prev", 900).collect()}
    for (k, ts), _ in rows.items():
        earlier = sorted(t for k2, t in rows if k2 == k and t < ts)
        assert got[(k, ts)] == (rows[(k, earlier[-1])] if earlier else None)
