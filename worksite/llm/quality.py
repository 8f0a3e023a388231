"""Scoring text quality by how well good and bad text help to compress it.

Two zstandard dictionaries are built, from text labelled good and from text
labelled bad.  The dictionary that resembles a text saves more bytes on it, so
the difference of the two compressed sizes, relative to the text's own, tells
the classes apart.  It is calibrated to a probability on labelled texts that
neither dictionary has seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.llm.calibration import Calibration

DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Labelled texts used at most: half build the dictionaries, half calibrate.
MOST_EXAMPLES = 6000
SAMPLE_BYTES = 8192


def labelled_sample(texts: DataFrame, labels: DataFrame, most: int) -> tuple[list, list[str], np.ndarray]:
    """(ids, texts, labels) of at most ``most`` rows of ``labels(id, label)``,
    spread evenly by a hash of their id, with their texts.  Rows without a
    label are left out."""
    chosen = (labels.filter(F.col("label").isNotNull()).select("id", "label")
              .orderBy(F.xxhash64("id"), "id", "label").limit(most))
    rows = texts.select("id", "text").join(F.broadcast(chosen), "id").collect()
    rows.sort(key=lambda r: (r["id"], r["label"], r["text"] or ""))
    return [r["id"] for r in rows], [r["text"] or "" for r in rows], np.array([r["label"] for r in rows], np.int64)


def _samples(texts: list[str]) -> list[bytes]:
    """The whole texts, cut into pieces of the size that dictionaries are trained on."""
    return [raw[lo:lo + SAMPLE_BYTES] for raw in map(str.encode, texts) for lo in range(0, len(raw), SAMPLE_BYTES)]


def _dictionary(texts: list[str]) -> zstandard.ZstdCompressionDict:
    samples = _samples(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return zstandard.ZstdCompressionDict(b"\n".join(samples)[:DICTIONARY_BYTES] or b"\n" * 8,
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class CompressionClassifier:
    """Fitted on labelled texts; small enough to broadcast."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        build, rest = slice(0, None, 2), slice(1, None, 2)
        known = list(zip(texts[build], labels[build]))
        raw = [_dictionary([t for t, y in known if y == label]) for label in (1, 0)]
        self.dictionaries = [(d.as_bytes(), trained) for d, trained in
                             ((d, d.dict_id() != 0) for d in raw)]
        self._open()
        self.calibration = Calibration(self.measures(texts[rest]), labels[rest])

    def _open(self) -> None:
        kinds = {True: zstandard.DICT_TYPE_FULLDICT, False: zstandard.DICT_TYPE_RAWCONTENT}
        self.compressors = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d, dict_type=kinds[trained]))
            for d, trained in self.dictionaries] + [zstandard.ZstdCompressor(level=LEVEL)]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._open()

    def measures(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), 5))
        for row, text in zip(out, texts):
            raw = (text or "").encode()
            good, bad, plain = (len(c.compress(raw)) for c in self.compressors)
            size = len(raw) + 1
            row[:] = (bad - good) / size, (bad - good) / plain, good / size, plain / size, np.log(size)
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.calibration.score(self.measures(texts))


def quality_scores(texts: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """``texts(id long, text)`` with ``score``, the probability that a text is good.

    ``labels(id, label)`` tells which texts are good (1) and bad (0); at most
    ``most_examples`` are learnt from, each as a whole, and the scores use
    nothing but the text.
    A null text counts as empty, and empty texts get a score like any other;
    repeated rows get equal scores.  Without labels of both classes, every
    score is the share of good ones.
    """
    _, known, classes = labelled_sample(texts, labels, most_examples)
    model = texts.sparkSession.sparkContext.broadcast(CompressionClassifier(known, classes))

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                part = batch.slice(lo, 1024)
                yield pa.record_batch({"id": part["id"],
                                       "score": pa.array(model.value.score(part["text"].to_pylist()), pa.float64())})
    return texts.select("id", "text").mapInArrow(run, "id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document.  A fifth of the documents, by a checksum of
    their id, teaches nothing, so that the scores can be judged on it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    return quality_scores(docs, labels.filter(~held_out)).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
