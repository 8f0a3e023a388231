"""Cutting passages that an earlier document already holds.

Every document is a reference for the later ones: its words are cut into
blocks of seven that do not overlap, and these anchors are indexed.  Each run
of seven consecutive words of every document probes the index.  Thirteen
words always hold one whole block, so whichever way two documents share a
window of thirteen words, one anchor is hit.  Hits are then extended, window
by window, to the maximal run of words that also begin in an earlier document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worksite.llm.exchange import (QUESTION, answers, gathered, in_chunks, looked_up, narrowed,
                                   questions, received, route_bits, settle, table)
from worksite.llm.words import Words, owners, read_words, rolling, whole_windows
from worksite.sources.store import Scratch

WINDOW = 13
ANCHOR = (WINDOW + 1) // 2
INDEXED, SEVERAL = 1, 2  # what a chunk tells about a run: one of its anchors; held by more than one document
SPACES = " \t\n\u000b\f\r"


def _distinct(keys: np.ndarray, told: np.ndarray, combine) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, told = keys[order], told[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], (combine.reduceat(told, first) if len(first) else told)


def _probes(words: Words, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """(where they begin, hash) of all runs of ``anchor`` words."""
    at = np.flatnonzero(whole_windows(words.offsets, anchor))
    return at, rolling(words.hashes, anchor)[at]


def _ask_anchors(group: pa.Table, anchor: int, bits: int) -> pa.Table:
    words = read_words(group["text"])
    at, runs = _probes(words, anchor)
    text = owners(words.offsets)[at]
    indexed = (at - words.offsets[text]) % anchor == 0
    order = np.argsort(runs, kind="stable")
    runs, text, indexed = runs[order], text[order], indexed[order]
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]]) if len(runs) else np.zeros(0, np.int64)
    told = np.zeros(len(first), np.uint8)
    if len(first):
        several = np.minimum.reduceat(text, first) != np.maximum.reduceat(text, first)
        told = (np.logical_or.reduceat(indexed, first) * INDEXED + several * SEVERAL).astype(np.uint8)
    return table(questions(group["chunk"][0].as_py(), runs[first], told, bits, narrow=True), QUESTION)


def _shared_anchors(route: int, group: pa.Table) -> pa.Table:
    """Back to each chunk: its runs that are an anchor somewhere and that
    more than one document holds."""
    keys, told, chunks, first = gathered(group, np.uint32, np.uint8)
    size = np.diff(np.r_[first, len(keys)])
    flags = np.bitwise_or.reduceat(told, first)
    shared = np.repeat((flags & INDEXED > 0) & ((flags & SEVERAL > 0) | (size > 1)), size)
    return table(answers(route, keys[shared], told[shared], chunks[shared]), QUESTION)


def _extended(words: Words, group: pa.Table, window: int, anchor: int,
              bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(where they begin, hash) of the windows that hold a shared anchor."""
    known, _ = received(group, np.uint32, np.uint8, narrow=True)
    at, runs = _probes(words, anchor)
    wide = narrowed(runs, bits).astype(np.uint64) | ((runs >> np.uint64(64 - bits)) << np.uint64(32))
    hit = np.zeros(len(words.hashes) + 1, np.int64)
    hit[at[looked_up(wide, known)[1]] + 1] = 1
    hits = np.cumsum(hit)
    begin = np.flatnonzero(whole_windows(words.offsets, window))
    begin = begin[hits[begin + window - anchor + 1] > hits[begin]]
    return begin, rolling(words.hashes, window)[begin]


def _ask_windows(texts: pa.Table, anchors: pa.Table, window: int, anchor: int, bits: int) -> pa.Table:
    if not texts.num_rows or not anchors.num_rows:
        return table([], QUESTION)
    words = read_words(texts["text"])
    begin, windows = _extended(words, anchors, window, anchor, bits)
    rank = texts["rank"].to_numpy()[owners(words.offsets)[begin]]
    keys, least = _distinct(windows, rank, np.minimum)
    return table(questions(texts["chunk"][0].as_py(), keys, least, bits), QUESTION)


def _first_holders(route: int, group: pa.Table) -> pa.Table:
    """Back to each chunk: the first document of each window it asked about,
    where another chunk holds the window too."""
    keys, told, chunks, first = gathered(group, np.uint64, np.int64)
    size = np.diff(np.r_[first, len(keys)])
    told = np.repeat(np.minimum.reduceat(told, first), size)
    several = np.repeat(size > 1, size)
    return table(answers(route, keys[several], told[several], chunks[several]), QUESTION)


def _cut_texts(texts: pa.Table, anchors: pa.Table, window: int, anchor: int, bits: int) -> pa.Table:
    """The chunk's texts without the words that repeat an earlier document.
    ``anchors`` holds both kinds of answers, told apart by ``kind``."""
    kind = anchors["kind"].to_numpy()
    shared, holders = anchors.filter(pa.array(kind == 0)), anchors.filter(pa.array(kind == 1))
    words = read_words(texts["text"])
    total, rank = len(words.hashes), texts["rank"].to_numpy()
    begin, windows = _extended(words, shared, window, anchor, bits)
    mine = rank[owners(words.offsets)[begin]]
    keys, least = _distinct(windows, mine, np.minimum)
    known, elsewhere = received(holders, np.uint64, np.int64)
    at, found = looked_up(keys, known)
    if len(known):
        least = np.where(found, np.minimum(least, elsewhere[at]), least)
    late = begin[least[np.searchsorted(keys, windows)] < mine]
    cover = np.zeros(total + 1, np.int64)
    np.add.at(cover, late, 1)
    np.add.at(cover, late + window, -1)
    gone = np.cumsum(cover)[:total] > 0
    sums = np.r_[0, np.cumsum(gone)]
    removed = sums[words.offsets[1:]] - sums[words.offsets[:-1]]
    texts_out, spans = texts["text"].to_pylist(), []
    for i in range(texts.num_rows):
        if not removed[i]:
            spans.append([])
            continue
        lo, hi = words.offsets[i], words.offsets[i + 1]
        edge = np.flatnonzero(np.diff(np.r_[False, gone[lo:hi], False]))
        spans.append([{"first_word": int(a), "n_words": int(b - a)} for a, b in edge.reshape(-1, 2)])
        kept, last = [], int(words.texts[i])
        for a, b in edge.reshape(-1, 2):
            kept.append(words.data[last:words.starts[lo + a]].tobytes())
            last = int(words.starts[lo + b]) if lo + b < hi else int(words.texts[i + 1])
        kept.append(words.data[last:int(words.texts[i + 1])].tobytes())
        texts_out[i] = b"".join(kept).decode()
    others = {name: texts[name] for name in texts.column_names if name not in ("text", "chunk")}
    return pa.table(others | {
        "n_words": pa.array(np.diff(words.offsets), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts_out, pa.string()),
        "repeats": pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])))})


def without_repeats(texts: DataFrame, window: int = WINDOW, scratch: Scratch | None = None) -> DataFrame:
    """``texts(rank long, text, ...)`` without repeated passages.

    A window is ``window`` consecutive words of one text.  Each word goes that
    lies in a window which also begins in a text of a smaller ``rank``; all
    windows are judged on the input.  Returns per row: ``rank`` and all further
    columns, ``n_words``, ``n_removed``, ``kept_text`` (what is left, its white space unchanged) and
    ``repeats`` (the maximal runs that went).

    A null text stays null and has no words, as have texts shorter than the
    window no windows.  Rows with equal ranks are no repeats of each other.
    Ranks must not be null, and further columns must not be named like those
    added or ``chunk``; a struct can hold what might clash.  The result reads tables kept in ``scratch``.
    """
    scratch = scratch or Scratch(texts.sparkSession, "repeats")
    anchor, bits = (window + 1) // 2, route_bits(texts)
    chunks = in_chunks(texts, scratch)
    asked = chunks.groupBy("chunk").applyInArrow(lambda g: _ask_anchors(g, anchor, bits), QUESTION)
    shared = scratch.keep(settle(asked, _shared_anchors))
    extended = (chunks.groupBy("chunk").cogroup(shared.groupBy("chunk"))
                .applyInArrow(lambda t, a: _ask_windows(t, a, window, anchor, bits), QUESTION))
    holders = scratch.keep(settle(extended, _first_holders))
    both = (shared.withColumn("kind", F.lit(0)).unionByName(holders.withColumn("kind", F.lit(1))))
    told = StructType.fromDDL("n_words long, n_removed long, kept_text string, "
                              "repeats array<struct<first_word: long, n_words: long>>")
    kinds = StructType([f for f in texts.schema if f.name != "text"] + told.fields)
    return (chunks.groupBy("chunk").cogroup(both.groupBy("chunk"))
            .applyInArrow(lambda t, a: _cut_texts(t, a, window, anchor, bits), kinds))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its words, how many of them repeat an earlier
    document, and a digest of the words that are left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    cut = without_repeats(docs.select(F.col("doc_id").alias("rank"), "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), f"[{SPACES}]+", " "))
    return cut.select(F.col("rank").alias("doc_id"), "n_words", "n_removed",
                      F.sha2(words, 256).alias("kept_sha256"), "repeats")
