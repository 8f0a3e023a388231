"""Groups of nearly equal texts, by HyperMinHash.

A text is its set of word shingles.  Each shingle's hash falls into one of 192
registers, which keeps the count of leading zeros of the least hash it saw and
ten bits of its mantissa (after Yu and Weber).  Bands of neighbouring
registers are the keys under which similar texts meet.  Registers that saw
nothing borrow from others for this, so that short texts meet as reliably as
long ones.

Texts that meet are compared with one hub of their band first.  What the
links found so far connect is never compared again, so a group of thousands of
near copies costs a few comparisons for each.  Texts of bands that still hold
different groups meet again under their rarest shingles, of which two similar
texts must share one, until each has been compared with all others there.  A
comparison first estimates the similarity from the registers, corrected for
chance agreement, and then confirms it on the full sets.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksite.llm.words import BASE, mix, owners, read_words, rolling, whole_windows
from worksite.operators.graph import smallest_reachable
from worksite.sources.store import Scratch

REGISTERS = 192
MANTISSA_BITS = 10
NOTHING = np.uint16(0xFFFF)
#: Chance that registers of unrelated sets agree, for this mantissa.
CHANCE = 0.17 * 2.0 ** -MANTISSA_BITS
#: An estimate rules a pair out only when this many standard errors too low.
ERRORS = 5.0
HUBS = 64


def shingle_sets(column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of all texts, where each text's begin).  A text
    of fewer than ``size`` words has one shingle, the whole; one without words
    has none."""
    words = read_words(column, lower=True)
    offsets, counts = words.offsets, np.diff(words.offsets)
    at = np.flatnonzero(whole_windows(offsets, size))
    hashes, text = rolling(words.hashes, size)[at], owners(offsets)[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([rolling(words.hashes[offsets[i]:offsets[i + 1]], int(counts[i]))[0] for i in short],
                     np.uint64)
    places = np.searchsorted(text, short)
    hashes, text = np.insert(hashes, places, whole), np.insert(text, places, short)
    begin = np.searchsorted(text, np.arange(len(counts) + 1))
    for lo, hi in zip(begin[:-1], begin[1:]):
        hashes[lo:hi].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.r_[0, np.cumsum(new)][begin]


def registers(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers for each text."""
    n = len(offsets) - 1
    least = np.full(n * REGISTERS, 1 << 32, np.int64)
    h = mix(shingles + np.uint64(BASE))
    place = ((h >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(least, owners(offsets) * REGISTERS + place, (h & np.uint64(0xFFFFFFFF)).astype(np.int64))
    mantissa, exponent = np.frexp(least + 1.0)
    packed = ((33 - exponent) << MANTISSA_BITS) | ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(least == 1 << 32, NOTHING, packed.astype(np.uint16)).reshape(n, REGISTERS)


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each attempt, the register that each register would borrow from;
    the last attempts are a full turn, so that one is always found."""
    random = np.random.default_rng(7).integers(0, REGISTERS, (2048, REGISTERS))
    turn = (np.arange(REGISTERS) + np.arange(REGISTERS)[:, None]) % REGISTERS
    return np.concatenate([random, turn])


def band_keys(rows: np.ndarray, per_band: int) -> np.ndarray:
    """The keys of each text; ``rows`` must hold something in every row."""
    filled = rows.copy()
    open_rows = np.flatnonzero((rows == NOTHING).any(axis=1))
    for lenders in _lenders():
        if not len(open_rows):
            break
        own, lent = filled[open_rows], rows[open_rows][:, lenders]
        own = np.where(own == NOTHING, lent, own)
        filled[open_rows] = own
        open_rows = open_rows[(own == NOTHING).any(axis=1)]
    bands = REGISTERS // per_band
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(rows), 1))
    for i in range(per_band):
        keys = mix(keys * np.uint64(BASE) + filled[:, i:bands * per_band:per_band])
    return keys


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _profiles(batches, size: int, per_band: int):
    for batch in batches:
        for lo in range(0, batch.num_rows, 2048):
            part = batch.slice(lo, 2048)
            shingles, offsets = shingle_sets(part["text"], size)
            counts = np.diff(offsets)
            some = np.flatnonzero(counts)
            rows = registers(shingles, offsets)[some]
            begin = offsets[:-1][some]
            total = np.add.reduceat(mix(shingles ^ np.uint64(BASE)), begin) if len(some) else shingles
            keys = band_keys(rows, per_band)
            width = keys.shape[1]
            digests = np.zeros(len(counts), np.uint64)
            digests[some] = total
            yield pa.record_batch({
                "id": part["id"], "n": pa.array(counts, pa.int64()),
                "digest": pa.array(digests.view(np.int64), mask=counts == 0),
                "bands": _lists(keys.ravel(), np.r_[0, np.cumsum((counts > 0) * width)])})


def _sets(batches, size: int):
    for batch in batches:
        for lo in range(0, batch.num_rows, 2048):
            part = batch.slice(lo, 2048)
            shingles, offsets = shingle_sets(part["text"], size)
            rows = [r.tobytes() for r in registers(shingles, offsets)]
            yield pa.record_batch({"id": part["id"], "registers": pa.array(rows, pa.binary()),
                                   "shingles": _lists(shingles, offsets)})


def _may_be_similar(similarity: float):
    @F.pandas_udf("boolean")
    def judge(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (left, right))
        used = ((a != NOTHING) | (b != NOTHING)).sum(axis=1)
        agree = ((a == b) & (a != NOTHING)).sum(axis=1)
        estimate = (agree / used - CHANCE) / (1 - CHANCE)
        return pd.Series(estimate >= similarity - ERRORS * np.sqrt(similarity * (1 - similarity) / used))
    return judge


def _rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """Keys under which all linked texts of ``texts(id, n, shingles)`` meet.

    Each text lists its shingles from the rarest to the most common.  Texts that
    share ``percent`` of their shingles share one of the first n - percent of n,
    plus one, so only those are keys: ``(band, id, n, before, size)``, with
    ``before`` the shingles that stand before it and ``size`` its texts.
    Passages that many texts hold thus bring no texts together.
    """
    text, band = Window.partitionBy("id"), Window.partitionBy("band")
    # counted in windows, so that each shingle is dealt out once and not again for a join
    held = texts.select("id", "n", F.explode("shingles").alias("band")).withColumn(
        "held", F.count(F.lit(1)).over(band)).filter("held > 1")
    # shingles that no other text holds come first and are not listed
    before = F.col("n") - F.count(F.lit(1)).over(text) + F.row_number().over(text.orderBy("held", "band")) - 1
    keys = held.withColumn("before", before).filter(100 * F.col("before") <= (100 - percent) * F.col("n")).drop("held")
    return keys.withColumn("size", F.count(F.lit(1)).over(band)).filter("size > 1")


def near_duplicates(texts: DataFrame, size: int = 5, percent: int = 80,
                    scratch: Scratch | None = None) -> DataFrame:
    """Groups of ``texts(id long, text)`` that near equality connects.

    A text's set holds its distinct runs of ``size`` words, A-Z in lower case;
    fewer words make one run.  Texts are linked when
    100 * shared >= percent * united, counted on the full sets.  Returns per
    row: ``id``, ``n_shingles`` and ``group``, the smallest id that links lead
    to, its own included.

    Null and empty texts have an empty set and are linked with nothing.  Ids
    must be unique and not null.  The result is stored in ``scratch``.
    """
    scratch = scratch or Scratch(texts.sparkSession, "near-duplicates")
    similarity = percent / 100
    per_band = int(math.log(0.325) / math.log(similarity))  # about a third of all bands agree at the limit
    texts = texts.select("id", "text")
    profiles = scratch.keep(texts.mapInArrow(
        lambda b: _profiles(b, size, per_band),
        "id long, n long, digest long, bands array<long>"))

    # equal sets stand as one from here on
    some = profiles.filter(F.col("n") > 0)
    classes = scratch.keep(some.groupBy("digest", "n").agg(F.min("id").alias("first"),
                                                           F.count(F.lit(1)).alias("rows")))
    firsts = some.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    entries = firsts.select("id", "n", F.explode("bands").alias("band"))
    band = Window.partitionBy("band")
    members = scratch.keep(entries.select("*", F.count(F.lit(1)).over(band).alias("size"),
                                          F.min(F.struct("id", "n")).over(band).alias("hub")).filter("size > 1"))
    met = members.select("id").distinct()
    # in buckets, as every comparison looks texts up by id
    sets = scratch.keep_bucketed(texts.join(met, "id", "left_semi").mapInArrow(
        lambda b: _sets(b, size), "id long, registers binary, shingles array<long>"),
        "id", int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    judge = _may_be_similar(similarity)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b, n_a, n_b) that are links."""
        fits = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        pairs = scratch.keep(pairs.filter(fits).distinct())  # so that few pairs are sent to the sets, not sets to them
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("registers").alias("r_" + side)), side)
        pairs = pairs.filter(judge("r_a", "r_b")).drop("r_a", "r_b")
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("shingles").alias("s_" + side)), side)
        common = F.size(F.array_intersect("s_a", "s_b"))
        pairs = pairs.withColumn("common", common)
        return pairs.filter(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))
                            ).select("a", "b")

    links = confirmed(members.filter(F.col("id") != F.col("hub.id")).select(
        F.col("hub.id").alias("a"), F.col("id").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b")))
    groups = scratch.keep(smallest_reachable(links, scratch))

    def undecided(members: DataFrame) -> DataFrame:
        """``members`` with their group so far, of keys that hold several."""
        grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        mixed = (grouped.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                 .filter("x != y").select("band"))
        return scratch.keep(grouped.join(mixed, "band", "left_semi"))

    crowded = undecided(members.drop("hub"))
    if not crowded.isEmpty():
        members = scratch.keep(_rarest_shingles(crowded.select("id", "n").distinct().join(sets, "id"), percent))
    share = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53)) * F.col("size")
    # how many shingles two texts can share whose first common one stands there
    left = F.least(F.col("n_a") - F.col("before_a"), F.col("n") - F.col("before"))
    can_match = 100 * left >= percent * (F.col("n_a") + F.col("n") - left)
    done, hubs = 0, HUBS
    while not crowded.isEmpty():
        # of keys that still hold several groups, members not yet compared with all others
        crowded = undecided(members.filter(F.col("size") > done))
        members = crowded.drop("component")
        turn = crowded.withColumn("share", share)
        new = turn.filter((F.col("share") >= done) & (F.col("share") < hubs)).select(
            "band", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "before", "component", "share")])
        pairs = turn.join(new, "band").filter((F.col("component") != F.col("component_a"))
                                              & (F.col("share_a") < F.col("share")) & can_match)
        links = confirmed(pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b"), "n_a", F.col("n").alias("n_b")))
        groups = scratch.keep(smallest_reachable(links.unionByName(
            groups.select(F.col("node").alias("a"), F.col("component").alias("b"))), scratch))
        done, hubs = hubs, hubs * HUBS

    groups = groups.select(F.col("node").alias("first"), "component")
    classes = scratch.keep(classes.join(groups, "first", "left").select(
        "digest", "n", F.coalesce("component", "first").alias("group")))
    return scratch.keep(profiles.select("id", "n", "digest").join(classes, ["digest", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("group", "id").alias("group")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles, with the
    first document of each group marked to stay."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"), size=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"),
                        (F.col("id") == F.col("group")).alias("kept"))
