"""Exact, near and partial duplicates against plain pairwise versions."""

import hashlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import LOWER, odd_texts, prose, words
from worksite.llm.exact_copies import drop_copies
from worksite.llm.near_duplicates import near_duplicates
from worksite.llm.near_vectors import near_vectors
from worksite.llm.repeats import without_repeats
from worksite.sources.store import Scratch


def groups(ids, links):
    """Smallest id that links lead to, for each id."""
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(odd_texts(), "id long, text string").repartition(3)


def test_exact_copies_and_a_second_batch(spark, texts):
    same = defaultdict(list)
    for i, text in odd_texts():
        same[(text or "").translate(LOWER)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in same.items() for i in ids}
    for _ in range(2):  # a batch that is run again gets the same answer
        found = drop_copies(texts, "digests_of_a_test", "first").collect()
        assert {r.id: (r.keep_id, r.group_size, r.kept, r.digest) for r in found} == want
    later = spark.createDataFrame([(900, "one"), (901, "new"), (902, "New")], "id long, text string")
    found = drop_copies(later, "digests_of_a_test", "second").collect()
    assert {r.id: (r.keep_id, r.kept) for r in found} == {900: (4, False), 901: (902, False), 902: (902, True)}


def test_digests_outlast_their_session(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = spark.createDataFrame([(1, "one"), (2, "two"), (3, None)], "id long, text string")
    drop_copies(first, "lasting_digests", "first", path=f"{tmp_path}/index").collect()
    spark.sql("DROP TABLE lasting_digests")  # a new session's catalogue doesn't know the table
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 7)
        for name in ("second", "second"):
            later = spark.createDataFrame([(10, "ONE"), (11, "three"), (12, "")], "id long, text string")
            found = drop_copies(later, "lasting_digests", name, path=f"{tmp_path}/index").collect()
            assert {r.id: (r.keep_id, r.kept) for r in found} == {10: (1, False), 11: (11, True), 12: (3, False)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.table("lasting_digests").count() == 4


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(texts, size, percent):
    sets = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if (w := words(t, True)) else set()
            for i, t in odd_texts()}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = {i: (len(s), g) for (i, s), g in zip(sets.items(), groups(sets, links).values())}
    assert {r.id: (r.n_shingles, r.group) for r in near_duplicates(texts, size, percent).collect()} == want


@pytest.mark.parametrize("window", [13, 50])
def test_repeats(texts, window):
    first, split = {}, {i: words(t) for i, t in odd_texts()}
    for i, w in split.items():
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    for r in without_repeats(texts.withColumnRenamed("id", "rank"), window).collect():
        w = split[r["rank"]]
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < r["rank"]
                for j in range(k, k + window)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert words(r.kept_text) == [x for j, x in enumerate(w) if j not in gone]
        assert {j for s in r.repeats for j in range(s.first_word, s.first_word + s.n_words)} == gone


def test_near_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 16))
    rows = [(i, [float(x) for x in centres[i % 6] + draw.normal(size=16) * 0.25]) for i in range(90)]
    rows += [(90, rows[0][1]), (91, [2 * x for x in rows[0][1]]), (92, None), (93, []), (94, [0.0] * 16),
             (95, [float("nan")] * 16), (96, [None] + [1.0] * 15), (97, [1.0, 2.0])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:92]}
    links = [(a, b) for a, b in combinations(unit, 2) if unit[a] @ unit[b] >= 0.9]
    degree = {i: sum(i in link for link in links) for i, _ in rows}
    want = {i: (degree[i], g) for i, g in groups([i for i, _ in rows], links).items()}
    found = near_vectors(spark.createDataFrame(rows, "id long, vector array<double>")).collect()
    assert {r.id: (r.n_links, r.group) for r in found} == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert drop_copies(none, "digests_of_nothing", "first").count() == 0
    assert near_duplicates(none).count() == 0
    assert without_repeats(none.withColumnRenamed("id", "rank")).count() == 0
    assert near_vectors(spark.createDataFrame([], "id long, vector array<float>")).count() == 0


def test_crowded_bands(spark):
    """Hundreds of texts that share most words, in groups that only chains of links connect."""
    base, draw = prose(40, 90).split(), np.random.default_rng(8)
    rows = []
    for i in range(500):  # one to nine words changed in texts of 90
        text = list(base)
        for at in draw.choice(90, draw.integers(1, 10), replace=False):
            text[at] = f"new{draw.integers(0, 40)}"
        rows.append((i, " ".join(text)))
    sets = {i: {tuple(w[k:k + 3]) for k in range(len(w) - 2)} for i, w in ((i, t.split()) for i, t in rows)}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    assert 100 < len(set(want.values())) < 480
    found = near_duplicates(spark.createDataFrame(rows, "id long, text string").repartition(3), 3, 85).collect()
    assert {r.id: r.group for r in found} == want


def test_bands_are_dealt_out_once(spark, texts, monkeypatch):
    """Texts that meet are found in one shuffle of the bands."""
    plans, keep = [], Scratch.keep

    def planned(self, df):
        if "hub" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df)
    monkeypatch.setattr(Scratch, "keep", planned)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        near_duplicates(texts)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [p.count("Exchange hashpartitioning(band#") for p in plans] == [1]
