"""Timer reports and sessions against a row-by-row simulation in Python.

Inputs are random small click sequences (a hot user, equal and late event
times); the simulation follows the reports' definitions one arrival at a time.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickweave.operators import windows

CLICKS = "seq BIGINT, user STRING, url STRING, ts_ms BIGINT"
EVENTS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.sampled_from(["./x", "./y"]),
                            st.integers(0, 40_000)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, events):
    return spark.createDataFrame([(i * 10, u, url, t) for i, (u, url, t) in enumerate(events)], CLICKS)


def _simulate_timers(rows, delay):
    """Timers per (user, time) while pending; each fires right after the first
    later row that strictly raises the largest event time to at least its time + 1."""
    pending, fired, hi = {}, [], None
    for seq, user, _, ts in rows:
        if (user, ts + delay) not in pending:
            pending[(user, ts + delay)] = seq
        raised = hi is None or ts > hi
        hi = ts if hi is None else max(hi, ts)
        if raised:
            for (u, at), s in list(pending.items()):
                if s < seq and hi - 1 >= at:
                    fired.append((s, u, at, seq))
                    del pending[(u, at)]
    fired += [(s, u, at, None) for (u, at), s in pending.items()]
    return sorted(fired, key=lambda r: r[0])


def _simulate_periodic(rows, period, behind):
    hi, first, counts, nxt, out = None, {}, {}, {}, []
    for seq, user, _, ts in rows:
        wm = None if hi is None else hi - 1
        if wm is None or ts >= wm - behind:
            if user not in first:
                first[user] = ts
                nxt[user] = ts + period
            counts[user] = counts.get(user, 0) + 1
        hi = ts if hi is None else max(hi, ts)
        for u in first:
            while nxt[u] <= hi - 1:
                out.append((u, nxt[u], counts[u]))
                nxt[u] += period
    return sorted(out)


def _simulate_early(rows, size, step):
    hi, groups = None, {}
    for seq, _, url, ts in rows:
        s = ts - ts % size
        wm = None if hi is None else hi - 1
        if wm is None or wm < s + size - 1:
            g = groups.setdefault((url, s), {"ticks": [s + k * step for k in range(size // step)] + [s + size - 1],
                                             "n": 0, "out": []})
            g["n"] += 1
        hi = ts if hi is None else max(hi, ts)
        for g in groups.values():
            while g["ticks"] and g["ticks"][0] <= hi - 1:
                g["out"].append((g["ticks"].pop(0), g["n"]))
    out = []
    for (url, s), g in groups.items():
        out += [(url, s, t, n) for t, n in g["out"]] + [(url, s, t, g["n"]) for t in g["ticks"]]
    return sorted(out)


@SETTINGS
@given(events=EVENTS, width=st.integers(1, 9_000))
def test_sessions_match_simulation(spark, events, width):
    df = _frame(spark, events)
    got = sorted(tuple(r) for r in windows.sessions(df, "user", "ts_ms", 2_000, width).select(
        "user", "session_start", "session_end", "cnt").collect())
    expected = []
    for user in {u for u, _, _ in events}:
        times = sorted(t for u, _, t in events if u == user)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last <= 2_000:
                last, n = t, n + 1
            else:
                expected.append((user, start, last + 2_000, n))
                start, last, n = t, t, 1
        expected.append((user, start, last + 2_000, n))
    assert got == sorted(expected)


def _simulate_timer_windows(rows, size):
    hi, pending, emitted, out = None, {}, {}, []
    for seq, _, url, ts in rows:
        s = ts - ts % size
        pending[(url, s)] = pending.get((url, s), 0) + 1
        raised = hi is None or ts > hi
        hi = ts if hi is None else max(hi, ts)
        if raised:
            for (u, ws), n in sorted(pending.items()):
                if hi - 1 >= ws + size - 1:
                    emitted[(u, ws)] = emitted.get((u, ws), 0) + 1
                    out.append((u, ws, emitted[(u, ws)], n, seq))
                    del pending[(u, ws)]
    for (u, ws), n in pending.items():
        emitted[(u, ws)] = emitted.get((u, ws), 0) + 1
        out.append((u, ws, emitted[(u, ws)], n, None))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def _simulate_close(rows, size, delay):
    hi, counts, closed = None, {}, {}
    for seq, user, _, ts in rows:
        s = ts - ts % size
        wm = None if hi is None else hi - delay - 1
        if wm is None or wm < s + size - 1:
            counts[(user, s)] = counts.get((user, s), 0) + 1
        raised = hi is None or ts > hi
        hi = ts if hi is None else max(hi, ts)
        if raised:
            for key in counts:
                if key not in closed and hi >= key[1] + size + delay:
                    closed[key] = hi - delay - 1
    return sorted((u, s, n, closed.get((u, s))) for (u, s), n in counts.items())
