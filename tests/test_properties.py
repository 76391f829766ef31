"""Skew-safe operators against brute-force definitions on generated tables.

The generated tables are small but dense in the awkward cases: few users and
items (so keys are hot), NULLs everywhere, equal timestamps, unknown actions
and many exact copies. Time slices are narrowed so that every example spans several.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.functions.schema import EVENT_SCHEMA, STEPS
from basketlens.operators import  sessions

ROW = st.tuples(
    st.sampled_from(["u1", "u2", "u3", None]),
    st.sampled_from(["i1", "i2", None]),
    st.sampled_from(["click", "collect", "cart", "buy", "share", "Click", None]),
    st.one_of(st.none(), st.integers(min_value=-5, max_value=400)),
    st.sampled_from(["c", None]),
)
TABLES = st.lists(ROW, max_size=30).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=60).map(lambda extra: rows + extra)
    if rows else st.just(rows)
)
SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def rank(action):
    return STEPS.index(action) + 1 if action in STEPS else len(STEPS) + 1


def sort_key(row):
    _, _, action, ts, _ = row
    return (ts is not None, ts if ts is not None else 0, rank(action), action is None, action or "")


def brute_paths(rows):
    pairs = defaultdict(list)
    for r in rows:
        pairs[(r[0], r[1])].append(r)
    out = []
    for (user, item), group in pairs.items():
        for pos, r in enumerate(sorted(group, key=sort_key), start=1):
            out.append((user, item, r[2], r[3], pos))
    return out


def brute_ordered_funnel(rows):
    reached = defaultdict(int)
    pairs = defaultdict(list)
    for r in rows:
        pairs[(r[0], r[1])].append(r)
    for (user, _), group in pairs.items():
        depth = 0
        for r in sorted(group, key=sort_key):
            if depth < len(STEPS) and r[2] == STEPS[depth]:
                depth += 1
        if user is not None:
            reached[user] = max(reached[user], depth)
    return tuple(sum(1 for d in reached.values() if d >= k) for k in range(1, len(STEPS) + 1))


def brute_sessions(rows, gap):
    by_user = defaultdict(list)
    for user, _, action, ts, _ in rows:
        if user is not None and ts is not None:
            by_user[user].append((ts, action))
    out = []
    for user, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        start = prev = evs[0][0]
        n = buys = 0
        for ts, action in evs:
            if ts - prev > gap:
                out.append((user, start, prev, n, buys))
                start, n, buys = ts, 0, 0
            n += 1
            buys += action == "buy"
            prev = ts
        out.append((user, start, prev, n, buys))
    return out


@SETTINGS
@given(TABLES, st.sampled_from([0, 1, 30, 1800]))
def test_sessions_match_brute_force(spark, rows, gap):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = Counter(tuple(r) for r in sessions.user_sessions(df, gap_seconds=gap).collect())
    assert got == Counter(brute_sessions(rows, gap))
