"""Graph jobs against brute force, on a made-up graph and on the tables."""

from collections import defaultdict, deque

from pyspark.sql import functions as F

from worksite.operators import graph as G
from worksite.operators import schedule as S
from worksite.sources.tables import read_table

# made-up dependency graph: a chain, a diamond, a 3-cycle feeding a tail,
# a self entry and an isolated pair
EDGES = [(2, 1), (3, 2), (4, 3), (5, 3), (6, 4), (6, 5),
         (10, 11), (11, 12), (12, 10), (13, 12), (14, 13),
         (20, 20), (21, 20), (30, 31)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "dependant_id long, prerequisite_id long")


def _closure(pairs):
    nxt = defaultdict(set)
    for d, p in pairs:
        if d != p:
            nxt[d].add(p)
    out = {}
    for s in list(nxt):
        dist, q = {}, deque([(s, 0)])
        while q:
            v, h = q.popleft()
            for w in nxt[v]:
                if w not in dist:
                    dist[w] = h + 1
                    q.append((w, h + 1))
        for a, h in dist.items():
            out[(s, a)] = h
    return out


def test_transitive_closure(spark):
    got = {(r.subproject_id, r.ancestor_id): r.min_hops
           for r in G.transitive_closure(_edges(spark, [e for e in EDGES if e[0] != e[1]]))
           .collect()}
    assert got == _closure(EDGES)


def test_strongly_connected(spark):
    got = {r.subproject_id: (r.cycle_group, r.group_size)
           for r in G.strongly_connected(_edges(spark, EDGES)).collect()}
    assert got == {10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 1)}


def test_connected_components(spark):
    und = [e for e in EDGES if e[0] != e[1]]
    got = {r.subproject_id: r.component_id
           for r in G.connected_components(_edges(spark, und)).collect()}
    assert got[6] == 1 and got[14] == 10 and got[31] == 30 and got[21] == 20
    assert len(set(got.values())) == 4


def test_closure_on_tables(spark, small_dir):
    sub = read_table(spark, small_dir, "subprojects")
    e = S.dependency_edges(sub, keep_self=False)
    pairs = [(r.dependant_id, r.prerequisite_id) for r in e.collect()]
    got = {(r.subproject_id, r.ancestor_id): r.min_hops for r in G.transitive_closure(e).collect()}
    assert got == _closure(pairs)


def test_forward_schedule_law(spark, small_dir):
    sub = read_table(spark, small_dir, "subprojects")
    sched = S.forward_schedule(sub)
    e = S.dependency_edges(sub, keep_self=False)
    rows = {r.subproject_id: r for r in sched.collect()}
    for r in e.collect():
        if r.prerequisite_id in rows and r.dependant_id in rows:
            assert rows[r.dependant_id].new_start >= rows[r.prerequisite_id].new_end
    assert all(r.shift_days >= 0 for r in rows.values())
    cyc = {r.subproject_id for r in G.strongly_connected(e).collect()}
    assert not (cyc & set(rows))


def _tarjan(nodes, nxt):
    index, low, on, stack, comps, counter = {}, {}, set(), [], [], [0]

    def visit(v):
        work = [(v, iter(nxt.get(v, ())))]
        index[v] = low[v] = counter[0]
        counter[0] += 1
        stack.append(v)
        on.add(v)
        while work:
            u, it = work[-1]
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(nxt.get(w, ()))))
                    break
                if w in on:
                    low[u] = min(low[u], index[w])
            else:
                work.pop()
                if work:
                    low[work[-1][0]] = min(low[work[-1][0]], low[u])
                if low[u] == index[u]:
                    comp = []
                    while True:
                        w = stack.pop()
                        on.discard(w)
                        comp.append(w)
                        if w == u:
                            break
                    comps.append(comp)

    for v in nodes:
        if v not in index:
            visit(v)
    return comps


def test_cycles_components_on_tables(spark, small_dir):
    sub = read_table(spark, small_dir, "subprojects")
    pairs = [(r.dependant_id, r.prerequisite_id) for r in S.dependency_edges(sub).collect()]
    nxt = defaultdict(set)
    for d, p in pairs:
        nxt[d].add(p)
    nodes = sorted({x for e in pairs for x in e})
    want = {}
    for comp in _tarjan(nodes, nxt):
        if len(comp) > 1 or comp[0] in nxt[comp[0]]:
            for v in comp:
                want[v] = (min(comp), len(comp))
    got = {r.subproject_id: (r.cycle_group, r.group_size)
           for r in G.strongly_connected(S.dependency_edges(sub)).collect()}
    assert got == want
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for d, p in pairs:
        if d != p:
            a, b = find(d), find(p)
            parent[max(a, b)] = min(a, b)
    comp_of = {v: find(v) for v in parent}
    got = {r.subproject_id: r.component_id
           for r in G.connected_components(S.dependency_edges(sub, keep_self=False)).collect()}
    assert set(got) == set(comp_of)
    members = defaultdict(list)
    for v, c in comp_of.items():
        members[c].append(v)
    assert all(got[v] == min(members[c]) for v, c in comp_of.items())


def test_forward_schedule_matches_topological_pass(spark, small_dir):
    import datetime as dt
    sub = read_table(spark, small_dir, "subprojects")
    dates = {r.subproject_id: (r.start, r.end) for r in S.sub_dates(sub).collect()
             if r.start is not None and r.end is not None}
    pairs = {(r.dependant_id, r.prerequisite_id)
             for r in S.dependency_edges(sub, keep_self=False).collect()
             if r.dependant_id in dates and r.prerequisite_id in dates}
    prereqs = defaultdict(set)
    for d, p in pairs:
        prereqs[d].add(p)
    nxt = {d: ps for d, ps in prereqs.items()}
    bad = set()
    for comp in _tarjan(sorted(dates), nxt):
        if len(comp) > 1:
            bad.update(comp)
    changed = True
    while changed:
        changed = False
        for d, p in pairs:
            if p in bad and d not in bad:
                bad.add(d)
                changed = True
    memo = {}

    def settle(v):
        if v not in memo:
            s, e = dates[v]
            start = max([s] + [settle(p)[1] for p in prereqs.get(v, ())])
            memo[v] = (start, start + (e - s))
        return memo[v]
    want = {v: settle(v) for v in dates if v not in bad}
    got = {r.subproject_id: (r.new_start, r.new_end) for r in S.forward_schedule(sub).collect()}
    assert got == want


def test_finish_forecast_aggregates_the_schedule(spark, small_dir):
    from worksite.plans import schedule as P
    sub = read_table(spark, small_dir, "subprojects")
    proj = {r.project_id: r.end_date for r in read_table(spark, small_dir, "projects").collect()}
    owner = {r.subproject_id: r.project_id for r in sub.collect()}
    per = defaultdict(list)
    for r in S.forward_schedule(sub).collect():
        if owner.get(r.subproject_id) in proj:
            per[owner[r.subproject_id]].append(r)
    got = {r.project_id: r for r in P.project_finish_forecast(spark, small_dir).collect()}
    assert set(got) == set(per)
    for pid, rows in per.items():
        g = got[pid]
        assert g.forecast_end == max(r.new_end for r in rows)
        assert g.n_shifted == sum(r.shift_days > 0 for r in rows)
        if g.planned_end is not None:
            assert g.delay_days == (g.forecast_end - g.planned_end).days
        else:
            assert g.delay_days is None


def test_critical_path_of_a_made_up_project(spark):
    projects = spark.createDataFrame([(1,), (2,), (3,)], "project_id long")
    rows = [  # id, first day, last day of May 2024, project, waits for
        (10, 1, 4, 1, []), (11, 4, 14, 1, [10]), (12, 4, 5, 1, [10, 10, 12]), (13, 14, 16, 1, [11, 12]),
        (14, 20, 14, 1, [13]),        # ends before it starts: counts -6 and is left out
        (20, 1, 3, 2, [13]),          # waits for another project only
        (21, 1, 9, 2, [22]), (22, 1, 9, 2, [21]), (23, 1, 30, 2, [21]),  # a cycle and what waits for it
        (30, 5, 5, 9, []),            # of no known project
    ]
    sub = spark.createDataFrame(
        [(i, f"2024-5-{a}", f"2024-5-{b}", p, w) for i, a, b, p, w in rows],
        "subproject_id long, start_date string, end_date string, project_id long, prerequisite_ids array<long>")
    got = {r.project_id: (r.total_days, r.subproject_ids)
           for r in S.critical_path(projects, sub, S.forward_schedule(sub)).collect()}
    assert got == {1: (15, [10, 11, 13]), 2: (2, [20])}


def test_critical_path_matches_recursion(spark, small_dir):
    from worksite.plans import schedule as P
    sub = read_table(spark, small_dir, "subprojects")
    settled = {r.subproject_id for r in S.forward_schedule(sub).collect()}
    known = {r.project_id for r in read_table(spark, small_dir, "projects").collect()}
    work = {r.subproject_id: (r.project_id, (r.end - r.start).days) for r in S.sub_dates(sub).collect()
            if r.subproject_id in settled and r.project_id in known}
    waits = defaultdict(set)
    for r in S.dependency_edges(sub, keep_self=False).collect():
        d, p = r.dependant_id, r.prerequisite_id
        if d in work and p in work and work[d][0] == work[p][0]:
            waits[d].add(p)
    memo = {}

    def longest(v):
        if v not in memo:
            memo[v] = work[v][1] + max([0] + [longest(p) for p in waits[v]])
        return memo[v]
    want = {}
    for v, (project, _) in work.items():
        want[project] = max(want.get(project, longest(v)), longest(v))
    rows = P.critical_path(spark, small_dir).collect()
    assert {r.project_id: r.total_days for r in rows} == want
    for r in rows:
        assert sum(work[v][1] for v in r.subproject_ids) == r.total_days
        assert all(a in waits[b] for a, b in zip(r.subproject_ids, r.subproject_ids[1:]))
