"""Windows, last-value selection, value runs and sessions."""

import datetime as dt
import random


from tideline.operators.intervals import value_runs
from tideline.operators.sessions import sessionize
from tideline.plans import pairs, readings

T0 = dt.datetime(2024, 1, 1)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_window_bounds_are_half_open_and_epoch_aligned(spark):
    rows = [(1, ts(4.999), "a"), (2, ts(5), "b"), (3, dt.datetime(1969, 12, 31, 23, 59, 58), "c"), (4, None, "d")]
    df = spark.createDataFrame(rows, "line_no long, event_time timestamp, line string")
    got = {r.line_no: (r.window_start, r.window_end) for r in pairs.assign_windows(df).collect()}
    assert got[1] == (T0, ts(5))
    assert got[2] == (ts(5), ts(10))
    assert got[3] == (dt.datetime(1969, 12, 31, 23, 59, 55), dt.datetime(1970, 1, 1))
    assert 4 not in got


def test_last_value_per_key_and_window(spark):
    lines = ["key1,Hello", "key2,World", "key1,hello", "key3,boy", "key4,hello", "key2,girl"]
    df = spark.createDataFrame([(i, T0, l) for i, l in enumerate(lines)], "line_no long, event_time timestamp, line string")
    got = {r.key: r.value for r in pairs.latest_value_per_key_window(df).collect()}
    assert got == {"key1": "hello", "key2": "girl", "key3": "boy", "key4": "hello"}


def test_window_statistics(spark):
    lines = ["1,0.1,Hello", "2,0.9,World", "2,0.2,World", "2,0.2,World", "2,-0.9,World", "1,-0.1,World",
             "1,0.3,World", "1,-0.1,World", "1,0.7,World"]
    df = spark.createDataFrame([(i, T0, l) for i, l in enumerate(lines)], "line_no long, event_time timestamp, line string")
    got = {r.category: r for r in readings.window_category_stats(df).collect()}
    assert got[1]["count"] == 5 and abs(got[1]["sum"] - 0.9) < 1e-6 and abs(got[1]["avg"] - 0.18) < 1e-6
    assert got[2]["count"] == 4 and abs(got[2]["sum"] - 0.4) < 1e-6 and abs(got[2]["avg"] - 0.1) < 1e-6
    assert got[1].window_end == ts(5)


def brute_runs(rows):
    out = []
    by_key = {}
    for k, v, t, s in rows:
        by_key.setdefault(k, []).append((t, s, v))
    for k, items in by_key.items():
        items.sort()
        runs = []
        for t, s, v in items:
            if not runs or runs[-1][1] != v:
                runs.append([t, v])
        for i, (t, v) in enumerate(runs):
            out.append((k, i + 1, v, t, runs[i + 1][0] if i + 1 < len(runs) else None))
    return sorted(out, key=repr)


def test_value_runs_match_a_single_ordered_pass(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        key = rng.choice(["hot"] * 8 + ["a", "b"])
        rows.append((key, rng.choice("xyz"), ts(rng.randrange(0, 4 * 3600)), i))
    # made-up repeats: same time, new sequence number
    rows += [(k, v, t, s + 10_000) for k, v, t, s in rows[:30]]
    df = spark.createDataFrame(rows, "k string, v string, t timestamp, s long")
    got = sorted((tuple(r) for r in value_runs(df, "k", "v", "t", "s", bucket_seconds=600).collect()), key=repr)
    assert got == brute_runs(rows)


def brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, i, t in rows:
        by_key.setdefault(k, []).append((t, i))
    for k, items in by_key.items():
        items.sort()
        start = prev = items[0][0]
        n = 0
        for t, _ in items:
            if (t - prev).total_seconds() > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev, n))
    return sorted(out, key=repr)


def test_sessions_match_a_single_ordered_pass(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, ts(rng.randrange(0, 3 * 3600))) for i in range(500)]
    rows.append((4, 9999, ts(300)))
    rows.append((4, 10000, ts(600)))  # exactly the gap: same session
    df = spark.createDataFrame(rows, "author_id long, message_id long, publish_time timestamp")
    got = sorted((tuple(r) for r in sessionize(df, "author_id", "publish_time", 300).collect()), key=repr)
    assert got == brute_sessions(rows, 300)


def test_group_values_keep_repeats_in_time_order(spark):
    rows = [(3, ts(1), "k,c"), (1, ts(1), "k,a"), (2, ts(0.5), "k,b"), (4, ts(1), "k,a")]
    df = spark.createDataFrame(rows, "line_no long, event_time timestamp, line string")
    r = pairs.group_values_per_key_window(df).first()
    assert r["values"] == ["b", "a", "c", "a"] and r.n == 4
