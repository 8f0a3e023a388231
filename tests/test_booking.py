"""Laws of the booking case runs, maximality included."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from worksite.operators import booking
from worksite.operators import machines as M
from worksite.operators import staff as S
from worksite.operators.feeds import current_absences, current_outages
from worksite.plans import cases
from worksite.sources.tables import RawTables


def _ov(a, b):
    (s1, e1), (s2, e2) = a, b
    return (e2 is None or s1 <= e2) and (e1 is None or e1 >= s2)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_machine_booking_laws(spark, data_root, folder):
    small_dir = f"{data_root}/{folder}"
    t = RawTables(spark, small_dir)
    new = [(r.item_id, r.requirement_id) for r in cases.machine_booking(spark, small_dir)
           .collect()]
    req = {r.requirement_id: r for r in M.dated_requirements(t.machine_requirements)
           .filter((F.col("end") >= F.col("start")) & (F.col("required_amount") > 0))
           .join(t.machine_models.select("model"), "model").collect()}
    model = {r.item_id: r.model for r in t.machine_items.collect()}
    existing = {(r.item_id, r.requirement_id) for r in t.machine_reservations.collect()}
    dated = {r.requirement_id: (r.start, r.end)
             for r in M.dated_requirements(t.machine_requirements).collect()}
    outages = [(r.item_id, r.start_date, r.end_date)
               for r in current_outages(t.machine_outages).collect()]
    have = {}
    for i, q in existing:
        have[q] = have.get(q, set()) | {i}
    need = {q: r.required_amount - len(have.get(q, ())) for q, r in req.items()}
    busy = {}
    for i, q in existing:
        if q in dated:
            busy.setdefault(i, []).append((q, dated[q]))
    for i, s, e in outages:
        busy.setdefault(i, []).append((None, (s, e)))
    got = {}
    for i, q in new:
        assert q in req and model.get(i) == req[q].model
        assert (i, q) not in existing
        got[q] = got.get(q, 0) + 1
        for other, iv in busy.get(i, []):
            assert other == q or not _ov(iv, dated[q]), (i, q, other)
    assert all(got[q] <= need[q] for q in got)
    by_item = {}
    for i, q in new:
        by_item.setdefault(i, []).append(dated[q])
    for ivs in by_item.values():
        for a in range(len(ivs)):
            for b in range(a + 1, len(ivs)):
                assert not _ov(ivs[a], ivs[b])
    # maximal: every requirement still short has no item left that fits
    for q, r in req.items():
        if need[q] - got.get(q, 0) <= 0:
            continue
        for i, m in model.items():
            if m != r.model or (i, q) in existing or (i, q) in set(new):
                continue
            blocked = any(_ov(iv, dated[q]) for other, iv in busy.get(i, []))
            blocked |= any(_ov(iv, dated[q]) for iv in by_item.get(i, []))
            assert blocked, (q, i)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_staffing_round_laws(spark, data_root, folder):
    small_dir = f"{data_root}/{folder}"
    t = RawTables(spark, small_dir)
    new = [(r.subproject_id, r.profession, r.employee_id)
           for r in cases.staffing_round(spark, small_dir).collect()]
    gap = {(r.subproject_id, r.profession): r.shortfall
           for r in S.staffing_shortfall(t.profession_requirements, t.employee_reservations)
           .collect()}
    dates = {r.subproject_id: (r.start, r.end) for r in S.dated_subprojects(t.subprojects)
             .collect()}
    quals = {(r.employee_id, r.profession) for r in S.qualifications(t.employees).collect()}
    booked = {(r.subproject_id, r.profession, r.employee_id)
              for r in t.employee_reservations.collect()}
    busy = {}
    for r in S.busy_intervals(t.employee_reservations, t.subprojects,
                              current_absences(t.absences)).collect():
        busy.setdefault(r.employee_id, []).append((r.start_date, r.end_date))
    got, mine = {}, {}
    for s, p, e in new:
        assert (e, p) in quals and (s, p, e) not in booked and s in dates
        got[(s, p)] = got.get((s, p), 0) + 1
        assert not any(_ov(iv, dates[s]) for iv in busy.get(e, []))
        mine.setdefault(e, []).append(dates[s])
    assert all(got[k] <= gap[k] for k in got)
    for ivs in mine.values():
        for a in range(len(ivs)):
            for b in range(a + 1, len(ivs)):
                lo = lambda iv: (min(iv), max(iv))
                assert not _ov(lo(ivs[a]), lo(ivs[b]))
    new_set = set(new)
    for (s, p), short in gap.items():
        if s not in dates or short - got.get((s, p), 0) <= 0:
            continue
        for e, q in quals:
            if q != p or (s, p, e) in booked or (s, p, e) in new_set:
                continue
            blocked = any(_ov(iv, dates[s]) for iv in busy.get(e, []))
            blocked |= any(_ov((min(iv), max(iv)), (min(dates[s]), max(dates[s])))
                           for iv in mine.get(e, []))
            assert blocked, (s, p, e)


@pytest.mark.parametrize("key", [["rid"], ["rid", "post"]])
def test_probes_stay_on_the_executors(spark, monkeypatch, capsys, key):
    plans, cut = [], booking._cut

    def explained(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return cut(df)

    monkeypatch.setattr(booking, "_cut", explained)
    day = date(2024, 1, 1)
    requests = spark.createDataFrame([(i, "a", day, day, 1) for i in range(4)],
                                     "rid long, grp string, lo date, hi date, need long").withColumn("post", F.col("grp"))
    members = spark.createDataFrame([("a", i) for i in range(9)], "grp string, member long")
    busy = spark.createDataFrame([(0, day, None)], "member long, start date, end date")
    got = booking.greedy_booking(requests, members, busy, key, requests.selectExpr(*key, "rid + 1 as member")).collect()
    assert len(got) == len({r.member for r in got} - {0}) == 4 and all(r.member != r.rid + 1 for r in got)
    probing = [p for p in plans if "explode(" in p]
    assert probing and not any("Broadcast" in p for p in probing)
