"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, and its result is
stored before the next begins.  All stages but the last return documents with
the columns they came with.  Rows are told apart by their place, not by
``doc_id``, so null and repeated ids, and whole rows that repeat, are handled
like any others.  No stage changes or drops a document for lacking a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.llm.bpe import vocabulary_path
from worksite.llm.exact_copies import drop_copies
from worksite.llm.near_duplicates import near_duplicates
from worksite.llm.packing import pack_texts
from worksite.llm.repeats import without_repeats
from worksite.llm.toxicity import toxicity_scorer
from worksite.session import new_run_dir
from worksite.sources.store import Scratch

TOXIC = 0.7
#: Passages of at least so many words go when an earlier document holds them.
PASSAGE_WORDS = 50

_last: list[Scratch] = []


def _scratch(spark: SparkSession, stage: str) -> Scratch:
    """Room for a stage; what the one before needed is released."""
    while _last:
        _last.pop().release()
    _last.append(Scratch(spark, stage))
    return _last[-1]


def _placed(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(place, document): the rows as structs, so that no name can clash."""
    return scratch.keep(docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("document")))


def _without(placed: DataFrame, dropped: DataFrame) -> DataFrame:
    return placed.join(dropped.select("place"), "place", "left_anti").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that nearest labelled examples don't show to be toxic."""
    _scratch(spark, "toxicity")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    texts = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    score = toxicity_scorer(texts, labels)
    return docs.filter(score(F.col("text"))["score"] < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the greatest ``doc_id``; A-Z and
    a-z count as equal, and null as empty."""
    scratch = _scratch(spark, "exact-copies")
    placed = _placed(docs, scratch)
    texts = placed.select(F.struct("document.doc_id", "place").alias("id"), "document.text")
    index = "digests_" + scratch.dir.rsplit("/", 1)[-1].replace("-", "_").lower()
    scratch.tables.append(index)
    found = drop_copies(texts, index, "documents", path=f"{scratch.dir}/index", scratch=scratch)
    return _without(placed, found.filter(~F.col("kept")).select("id.place"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its runs of
    five words; documents without words are no duplicates."""
    scratch = _scratch(spark, "near-duplicates")
    placed = _placed(docs, scratch)
    found = near_duplicates(placed.select(F.col("place").alias("id"), "document.text"), scratch=scratch)
    return _without(placed, found.filter(F.col("id") != F.col("group")).select(F.col("id").alias("place")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier one holds;
    ``n_chars`` follows the text."""
    texts = docs.select(F.monotonically_increasing_id().alias("rank"), "text",
                        F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    cut = without_repeats(texts, PASSAGE_WORDS, _scratch(spark, "repeats"))
    length = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("kept_text"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 ids."""
    _scratch(spark, "packing")
    return pack_texts(docs.select(F.col("doc_id").alias("id"), "text"), vocabulary_path()).withColumnRenamed(
        "id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    while _last:
        _last.pop().release()
    return docs
