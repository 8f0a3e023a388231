"""Interval operators against brute force on made-up intervals."""

import datetime as dt
import random

import pytest

from worksite.functions.intervals import merge_intervals
from worksite.operators.availability import first_free, free_members, horizon_of, overlapping_pairs

D0 = dt.date(2024, 1, 1)


def _day(n):
    return D0 + dt.timedelta(days=n)


def _overlaps(a, b):
    (s1, e1), (s2, e2) = a, b
    return (e2 is None or s1 <= e2) and (e1 is None or e1 >= s2)


def _random_intervals(rng, n, keys, odd=0.05):
    rows = []
    for _ in range(n):
        s = rng.randint(0, 200)
        kind = rng.random()
        if kind < 0.1:
            e = None
        elif kind < 0.1 + odd:
            e = s - rng.randint(1, 5)        # ends before it starts
        else:
            e = s + rng.randint(0, 40)
        rows.append((rng.choice(keys), _day(s), None if e is None else _day(e)))
    return rows


def test_overlapping_pairs_matches_brute_force(spark):
    rng = random.Random(7)
    left = [(i, *r) for i, r in enumerate(_random_intervals(rng, 120, ["a", "b", "c"]))]
    right = [(i, *r) for i, r in enumerate(_random_intervals(rng, 150, ["a", "b", "c"]))]
    ldf = spark.createDataFrame(left, "lid int, k string, ls date, le date")
    rdf = spark.createDataFrame(right, "rid int, k string, rs date, re date")
    horizon = horizon_of((ldf, "ls"), (rdf, "rs"))
    got = {(r.lid, r.rid) for r in overlapping_pairs(ldf, rdf, ["k"], "ls", "le", "rs", "re",
                                                     horizon).collect()}
    want = {(a[0], b[0]) for a in left for b in right
            if a[1] == b[1] and _overlaps((a[2], a[3]), (b[2], b[3]))}
    assert got == want


def test_merge_intervals_covers_same_days(spark):
    rng = random.Random(3)
    rows = [r for r in _random_intervals(rng, 300, ["x", "y"]) if r[2] is None or r[2] >= r[1]]
    df = spark.createDataFrame(rows, "k string, start_date date, end_date date")
    merged = merge_intervals(df, ["k"], salt_buckets=4).collect()
    horizon = 400

    def days(iv):
        s = (iv[0] - D0).days
        e = horizon if iv[1] is None else (iv[1] - D0).days
        return set(range(s, e + 1))

    for k in ("x", "y"):
        want = set().union(*[days((r[1], r[2])) for r in rows if r[0] == k])
        periods = sorted([(r.start_date, r.end_date) for r in merged if r.k == k])
        got = set().union(*[days(p) for p in periods])
        assert got == want
        for (s1, e1), (s2, _) in zip(periods, periods[1:]):
            assert e1 is not None and (s2 - e1).days > 1   # neither overlap nor touch


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_free_members_matches_brute_force(spark, seed):
    """Intervals and windows that end before they start are among both sides."""
    rng = random.Random(seed)
    members = [("g1", f"m{i:02d}") for i in range(12)] + [("g2", f"m{i:02d}") for i in range(8, 20)]
    busy = [(f"m{rng.randint(0, 18):02d}", s, e) for _, s, e in
            _random_intervals(rng, 60, ["-"], odd=0.3)]
    reqs = []
    for i, (_, s, e) in enumerate(_random_intervals(rng, 80, ["-"], odd=0.3)):
        reqs.append((i, rng.choice(["g1", "g2", "g3", None]), s, e, f"m{rng.randint(0, 19):02d}"))
    rdf = spark.createDataFrame(reqs, "rid int, grp string, lo date, hi date, me string")
    mdf = spark.createDataFrame(members, "grp string, member string")
    bdf = spark.createDataFrame(busy, "member string, start date, end date")
    got = {r.rid: (r.n_free, r.first_free) for r in free_members(rdf, mdf, bdf, ["rid"]).collect()}
    others = {r.rid: (r.n_free, r.first_free) for r in free_members(rdf, mdf, bdf, ["rid"], "me").collect()}
    probed = {r.rid: r.first_free for r in first_free(rdf, mdf, bdf, ["rid"], "me",
                                                      first_block=2, growth=2).collect()}
    for rid, grp, lo, hi, me in reqs:
        free = sorted(m for g, m in members if g == grp and not any(
            b[0] == m and _overlaps((b[1], b[2]), (lo, hi)) for b in busy))
        assert got[rid] == (len(free), free[0] if free else None), rid
        free = [m for m in free if m != me]
        assert others[rid] == (len(free), free[0] if free else None), rid
        assert probed[rid] == others[rid][1], rid


def test_free_members_with_large_ids(spark):
    """Ids beyond the exact range of doubles come back unchanged."""
    big = 2 ** 60 + 1
    requests = spark.createDataFrame([(1, "g", _day(5), _day(6)), (2, "g", _day(1), _day(2))],
                                     "rid int, grp string, lo date, hi date")
    members = spark.createDataFrame([("g", big), ("g", big + 1)], "grp string, member long")
    busy = spark.createDataFrame([(big, _day(2), _day(3)), (big + 1, _day(5), None)], "member long, start date, end date")
    assert sorted(map(tuple, free_members(requests, members, busy, ["rid"]).collect())) == [(1, 1, big), (2, 1, big + 1)]
    nobody = free_members(requests, members.limit(0), busy, ["rid"]).collect()
    assert sorted(map(tuple, nobody)) == [(1, 0, None), (2, 0, None)]
