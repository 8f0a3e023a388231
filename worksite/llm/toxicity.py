"""Scoring toxicity by the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over the terms
that tell the classes apart: words, and the beginnings of words, so that
endings don't matter.  The examples lie in an inverted index cut into blocks,
which knows each term's greatest weight in each block.  That bounds what a
block can offer, so blocks are read from the most promising on, until none
left can hold a nearer example.  The nearest examples vote, weighted by their
cosine; the vote is calibrated to a probability and they are the evidence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.llm.calibration import Calibration
from worksite.llm.quality import labelled_sample
from worksite.llm.words import owners, read_words

#: Labelled texts used at most: two thirds are indexed, one third calibrates.
MOST_EXAMPLES = 6000
BEGINNINGS = (4, 5, 6, 7, 8)
#: A term counts when its chi-squared statistic exceeds this; chance alone gives that about once in 100,000 terms.
LEAST_CHI_SQUARED = 20.0
NEIGHBOURS = 15
BLOCK = 64
#: Texts read side by side while fitting, which bounds the memory it takes.
TOGETHER = 256


def _terms(column) -> tuple[np.ndarray, np.ndarray]:
    """(terms, text of each) for words and their beginnings."""
    words = read_words(column, lower=True, prefixes=BEGINNINGS)
    text = owners(words.offsets)
    terms, texts = [words.hashes], [text]
    for part in words.prefixes:
        terms.append(part[part != 0])
        texts.append(text[part != 0])
    return np.concatenate(terms), np.concatenate(texts)


def _merged(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(terms)
    terms = terms[order]
    first = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:len(terms)])
    return terms[first], np.add.reduceat(counts[order], first, axis=0) if len(first) else counts


def _spread(column, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct terms, how many texts and how many toxic texts hold each),
    gathered from a few texts at a time."""
    terms, counts = np.zeros(0, np.uint64), np.zeros((0, 2), np.int32)
    for lo in range(0, len(column), TOGETHER):
        new, text = _terms(column.slice(lo, TOGETHER))
        order = np.lexsort((text, new))
        new, text = new[order], text[order]
        once = np.flatnonzero(np.r_[True, (new[1:] != new[:-1]) | (text[1:] != text[:-1])][:len(new)])
        held = np.c_[np.ones(len(once), np.int32), labels[lo + text[once]].astype(np.int32)]
        new, held = _merged(new[once], held)
        terms, counts = _merged(np.r_[terms, new], np.r_[counts, held])
    return terms, counts


class NearestExamples:
    """The index, its vocabulary and the calibration; small enough to broadcast."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        indexed = np.arange(len(texts)) % 3 > 0
        known = pa.array([t for t, i in zip(texts, indexed) if i], pa.string())
        self.labels = labels[indexed]
        self._choose(*_spread(known, self.labels))
        some, parts = [np.zeros(0, np.int64)], [np.zeros((0, len(self.vocabulary)))]
        for lo in range(0, len(known), TOGETHER):
            part = known.slice(lo, TOGETHER)
            vectors, lengths = self._vectors(*_terms(part), len(part))
            some.append(np.flatnonzero(lengths) + lo)
            parts.append(vectors[lengths > 0])
        some, weights = np.concatenate(some), np.concatenate(parts)
        self.examples, self.labels = np.flatnonzero(indexed)[some], self.labels[some]
        # like examples share blocks, which makes the bounds tight
        order = np.lexsort((weights.argmax(axis=1), self.labels)) if weights.size else []
        order = np.asarray(order, np.int64)
        self.examples, self.labels, weights = self.examples[order], self.labels[order], weights[order]
        self.blocks = [weights[lo:lo + BLOCK] for lo in range(0, len(weights), BLOCK)]
        self.block_max = np.array([b.max(axis=0) for b in self.blocks]) if self.blocks else None
        rest = pa.array([t for t, i in zip(texts, indexed) if not i], pa.string())
        measures = [self._measures(rest.slice(lo, TOGETHER))[0] for lo in range(0, len(rest), TOGETHER)]
        self.calibration = Calibration(np.concatenate([np.zeros((0, 4)), *measures]), labels[~indexed])

    def _choose(self, terms: np.ndarray, counts: np.ndarray) -> None:
        """Keep the terms whose presence depends on the label."""
        n, toxic = len(self.labels), int(self.labels.sum())
        held, bad = counts.astype(float).T
        apart = n * (bad * (n - held) - (toxic - bad) * held) ** 2
        chance = held * (n - held) * max(toxic, 1) * max(n - toxic, 1)
        good = (apart > LEAST_CHI_SQUARED * chance) & (held < n) & (bad * n > held * toxic)
        self.vocabulary = terms[good]
        self.rarity = np.log((n + 1) / (held[good] + 1)) + 1

    def _vectors(self, terms: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """TF-IDF vectors of length 1, and how long they were before."""
        size = len(self.vocabulary)
        if not size:
            return np.zeros((n, 0)), np.zeros(n)
        at = np.minimum(np.searchsorted(self.vocabulary, terms), size - 1)
        found = self.vocabulary[at] == terms
        counts = np.bincount(text[found] * size + at[found], minlength=n * size).reshape(n, size)
        weights = np.log1p(counts) * self.rarity
        lengths = np.linalg.norm(weights, axis=1)
        return weights / np.maximum(lengths, 1e-12)[:, None], lengths

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cosine, position) of each query's nearest examples, nearest first;
        cosine 0 where there are fewer."""
        cosines, found = np.zeros((len(queries), NEIGHBOURS)), np.zeros((len(queries), NEIGHBOURS), np.int64)
        if not self.blocks:
            return cosines, found
        bounds = queries @ self.block_max.T
        turns = np.argsort(-bounds, axis=1, kind="stable")
        left = np.arange(len(queries))
        for turn in range(len(self.blocks)):
            block = turns[left, turn]
            promising = bounds[left, block] > cosines[left, -1]
            left, block = left[promising], block[promising]
            if not len(left):
                break
            for b in np.unique(block):
                asking = left[block == b]
                near = queries[asking] @ self.blocks[b].T
                places = np.broadcast_to(np.arange(near.shape[1]) + b * BLOCK, near.shape)
                near, places = np.c_[cosines[asking], near], np.c_[found[asking], places]
                best = np.argsort(-near, axis=1, kind="stable")[:, :NEIGHBOURS]
                cosines[asking] = np.take_along_axis(near, best, axis=1)
                found[asking] = np.take_along_axis(places, best, axis=1)
        return cosines, found

    def _measures(self, column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, text = _terms(column)
        vectors, lengths = self._vectors(terms, text, len(column))
        queries, which = np.unique(vectors, axis=0, return_inverse=True)
        cosines, found = self.nearest(queries)
        votes = self.labels[found] if len(self.labels) else found
        toxic, total = (cosines * votes).sum(axis=1), cosines.sum(axis=1)
        votes = np.c_[toxic / NEIGHBOURS, (total - toxic) / NEIGHBOURS]
        which = which.ravel()
        size = np.log1p(np.bincount(text, minlength=len(column)))  # long texts hold telling terms by chance
        return np.c_[votes[which], lengths, lengths / (1 + size)], cosines[which], found[which]

    def score(self, column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(probability, cosines, numbers of the nearest examples)"""
        measures, cosines, found = self._measures(column)
        return self.calibration.score(measures), cosines, self.examples[found] if len(self.examples) else found


def toxicity_scorer(texts: DataFrame, labels: DataFrame,
                    most_examples: int = MOST_EXAMPLES) -> Callable[[Column], Column]:
    """A function from a text column to (score, evidence); see :func:`toxicity_scores`."""
    ids, known, classes = labelled_sample(texts, labels, most_examples)
    model = texts.sparkSession.sparkContext.broadcast((NearestExamples(known, classes), np.array(ids, np.int64)))
    evidence = pa.list_(pa.struct([("id", pa.int64()), ("cosine", pa.float64())]))

    @F.arrow_udf("score double, evidence array<struct<id: long, cosine: double>>")
    def score(column: pa.Array) -> pa.Array:
        examples, names = model.value
        parts = []
        for lo in range(0, len(column), 1024):
            scores, cosines, found = examples.score(column.slice(lo, 1024))
            near = [[{"id": int(names[i]), "cosine": float(c)} for i, c in zip(f, cs) if c > 0] if cs[0] > 0 else []
                    for f, cs in zip(found[:, :3], cosines[:, :3])]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(near, evidence)], ["score", "evidence"]))
        return pa.concat_arrays(parts)
    return score


def toxicity_scores(texts: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """``texts(id, text)`` with ``score``, the probability that a text is toxic,
    and ``evidence``, its nearest labelled examples with their cosine.

    ``labels(id long, label)`` tells which texts are toxic (1) and which are not
    (0); at most ``most_examples`` are learnt from, and the scores use nothing
    but the text.  A null text counts as empty.  Texts without any telling
    term, empty ones included, have no evidence; repeated rows get equal
    scores.  Without labels of both classes, every score is the share of toxic
    ones.
    """
    score = toxicity_scorer(texts, labels, most_examples)
    return texts.select("id", score(F.col("text")).alias("found")).select("id", "found.score", "found.evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the documents, by a checksum of
    their id, teaches nothing, so that the scores can be judged on it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("id").cast("string")) % 3 == 1
    return toxicity_scores(docs, labels.filter(~held_out)).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
