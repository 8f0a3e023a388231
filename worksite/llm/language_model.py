"""Scoring texts with a language model learnt from the corpus itself.

Words and pairs of neighbouring words are counted over the whole training
part.  Every chunk of texts asks for the counts of its own words and pairs, so
no machine holds the model, and none of it is left out however large the
corpus grows.  Pairs are told apart by 32 bits of their hash besides those of
their route.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.llm.exchange import (QUESTION, answers, gathered, in_chunks, looked_up, questions,
                                   received, route_bits, settle, table)
from worksite.llm.words import BASE, mix, read_words
from worksite.sources.store import Scratch

#: How many observations the word's own frequency weighs against those of the pair.
PRIOR_WEIGHT = 4.0
END = np.uint64(0x5DEECE66D)  # stands for the end of a text, and for what precedes its first word
STATISTICS = -1               # the chunk of rows that go to all chunks


def _tokens(column) -> tuple[np.ndarray, np.ndarray]:
    """(tokens of all texts, where each text begins): words, then one end each."""
    words = read_words(column, lower=True)
    n = len(words.offsets) - 1
    offsets = words.offsets + np.arange(n + 1)
    tokens = np.full(offsets[-1], END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[offsets[1:] - 1] = False
    tokens[inner] = words.hashes
    return tokens, offsets


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return mix(np.r_[END, tokens[:-1]] * np.uint64(BASE) + tokens)


def _counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(weights[order], first)


def _ask(group: pa.Table, bits: int) -> pa.Table:
    tokens, offsets = _tokens(group["text"])
    learn = np.repeat(group["learn"].to_numpy(zero_copy_only=False).astype(np.int64), np.diff(offsets))
    chunk = group["chunk"][0].as_py()
    words, seen = _counted(tokens, learn)
    pairs, times = _counted(_pairs(tokens), learn)
    rows = [*questions(chunk, words, seen, bits),
            *questions(chunk, pairs, times.astype(np.uint32), bits, 1 << bits, narrow=True)]
    return table(rows, QUESTION)


def _planes(counts: np.ndarray) -> bytes:
    """Counts with all their lowest bytes first, then the next ones: most
    counts are small, so the later bytes are zeros that compress to nothing."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _settle(route: int, group: pa.Table, bits: int) -> pa.Table:
    if route < 1 << bits:
        keys, told, chunks, first = gathered(group, np.uint64, np.int64)
        totals = np.add.reduceat(told, first)
        rows = list(answers(route, keys, np.repeat(totals, np.diff(np.r_[first, len(keys)])), chunks))
        known = np.array([totals.sum(), np.count_nonzero(totals)], np.int64)
        return table([*rows, (route, STATISTICS, b"", known.tobytes())], QUESTION)
    keys, told, chunks, first = gathered(group, np.uint32, np.uint32)
    totals = np.add.reduceat(told.astype(np.int64), first)
    counts = np.repeat(totals, np.diff(np.r_[first, len(keys)]))
    # A chunk knows the order of its pairs, so their keys need not return.
    return table([(r, chunk, b"", _planes(np.frombuffer(told, np.int64)))
                  for r, chunk, _, told in answers(route, keys, counts, chunks)], QUESTION)


def _pair_counts(pairs: np.ndarray, told: pa.Table) -> np.ndarray:
    """How often each pair was learnt, from the answers of all routes."""
    by_route = sorted(zip(told["route"].to_pylist(), told["told"].to_pylist()))
    counts = np.concatenate([_from_planes(data) for _, data in by_route])
    return counts[np.unique(pairs, return_inverse=True)[1]]


def _score(texts: pa.Table, told: pa.Table, bits: int, tokens_seen: int, words_seen: int,
           weight: float) -> pa.Table:
    tokens, offsets = _tokens(texts["text"])
    of_pairs = pc.greater_equal(told["route"], 1 << bits)
    known, counts = received(told.filter(pc.invert(of_pairs)), np.uint64, np.int64)
    seen = counts[looked_up(tokens, known)[0]]
    alone = (seen + 1) / (tokens_seen + words_seen + 1)
    before = np.r_[0, seen[:-1]]
    ends = int(counts[looked_up(np.array([END]), known)[0][0]])
    before[offsets[:-1]] = ends
    together = np.minimum(_pair_counts(_pairs(tokens), told.filter(of_pairs)), np.minimum(before, seen))
    joint = (together + weight * alone) / (before + weight)
    first = offsets[:-1]
    return pa.table({
        "doc_id": texts["doc_id"], "learn": texts["learn"],
        "n_tokens": pa.array(np.diff(offsets), pa.int64()),
        "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), first)),
        "train_tokens": pa.array(np.full(len(first), tokens_seen, np.int64)),
        "base_score": pa.array(np.add.reduceat(np.log10(alone), first)),
        "score": pa.array(np.add.reduceat(np.log10(joint), first))})


def language_model_scores(texts: DataFrame, weight: float = PRIOR_WEIGHT,
                          scratch: Scratch | None = None) -> DataFrame:
    """Log10 probability of each text of ``texts(doc_id long, text, learn boolean)``
    under a model of the texts where ``learn`` holds.

    Tokens are a text's words, with A-Z in lower case, then one end.  A word
    alone has probability (c + 1) / (N + V + 1), with c its count, N all tokens
    and V the distinct ones; ``base_score`` sums its logarithms.  After a word
    seen h times, one that followed it p times has probability
    (p + weight * alone) / (h + weight); ``score`` sums those.

    A null text counts as empty (one token, the end), a null ``learn`` as
    false; repeated rows are scored, and learnt, each by itself.  Without any
    training text all counts are 0.
    """
    spark = texts.sparkSession
    scratch = scratch or Scratch(spark, "language-model")
    bits = route_bits(texts)
    chunks = in_chunks(texts.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn")), scratch)
    asked = chunks.groupBy("chunk").applyInArrow(lambda g: _ask(g, bits), QUESTION)
    settled = scratch.keep(settle(asked, lambda route, g: _settle(route, g, bits)))
    statistics = [np.frombuffer(r["told"], np.int64)
                  for r in settled.filter(F.col("chunk") == STATISTICS).collect()]  # two numbers a route
    tokens_seen, words_seen = (int(x) for x in np.sum(statistics, axis=0)) if statistics else (0, 0)
    told = settled.filter(F.col("chunk") >= 0)
    return (chunks.groupBy("chunk").cogroup(told.groupBy("chunk"))
            .applyInArrow(lambda t, a: _score(t, a, bits, tokens_seen, words_seen, weight),
                          "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the
    corpus; the rest is held out, by a checksum of its id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model_scores(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
