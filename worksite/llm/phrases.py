"""Finding phrases: words that stand together more often than apart.

Words are counted first, and those seen often enough get a number.  Every chunk
of texts then counts its pairs of such words in a quotient filter, and the chunks'
filters are merged range by range.  Frequent pairs get numbers of their own, so
that three or four words are again just two numbers, counted the same way.  A
phrase is never more frequent than its parts, so nothing is lost by leaving out
rare words and pairs, and all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksite.llm.quotient_filter import QuotientFilter, merged, permuted, restored
from worksite.llm.words import LOWER_CODES, text_buffer
from worksite.operators.changes import with_sequence
from worksite.sources.store import Scratch

LEAST_COUNT = 30
#: A phrase goes when a longer one around it has so many percent of its count.
INSIDE_PERCENT = 80
BEST = 2000
CHUNK_BYTES = 2 << 20
#: Pairs that one task merges at a time.
ROUTE_PAIRS = 1 << 21
FILTERS = "route int, chunk long, filter binary"
ALL_CHUNKS = -1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.full(256, IN_WORD, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[ord(c) for c in ".,;:!?\n\u000b\f\r"]] = BREAK


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(distinct words, all words in order as positions there plus 1).  A 0
    stands wherever no phrase may pass: between texts and at punctuation."""
    joined = "\n".join([t or "" for t in texts.to_pylist()]).encode()
    data = LOWER[np.frombuffer(joined, np.uint8)]
    kinds = KINDS[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kinds == IN_WORD
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    sizes = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1 - starts
    offsets = np.r_[0, np.cumsum(sizes)]
    letters = data[inside[1:-1]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
    new = np.diff(piece, prepend=0) > 0
    sequence = np.zeros(len(starts) + int(new.sum()), np.uint32)
    sequence[np.arange(len(starts)) + np.cumsum(new)] = words.indices.to_numpy().astype(np.uint32) + 1
    return words.dictionary, sequence


def _chunks(batches) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        offsets, lo = text_buffer(batch["text"])[1], 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1)
            part = batch.slice(lo, hi - lo)
            for lang in pc.unique(part["lang"]).to_pylist():
                words, sequence = split_words(part["text"].filter(pc.equal(part["lang"], lang)))
                if len(words):
                    counts = np.bincount(sequence, minlength=len(words) + 1)[1:]
                    yield pa.record_batch({
                        "chunk": pa.array([number], pa.int64()), "lang": pa.array([lang], pa.string()),
                        "words": pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())),
                        "counts": pa.ListArray.from_arrays([0, len(words)], pa.array(counts, pa.int64())),
                        "sequence": pa.array([sequence.tobytes()], pa.binary())})
                    number += 1
            lo = hi


def _numbered(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
    """The chunk's words by their numbers, 0 for rare ones."""
    if not chunk.num_rows:
        return pa.table({"chunk": pa.array([], pa.int64()), "sequence": pa.array([], pa.binary())})
    sequence = np.frombuffer(chunk["sequence"][0].as_buffer(), np.uint32)
    number = np.zeros(int(sequence.max()) + 1, np.uint32)
    number[numbers["place"].to_numpy() + 1] = numbers["number"].to_numpy()
    sequence = number[sequence]
    sequence = sequence[(sequence > 0) | np.r_[True, sequence[:-1] > 0]]  # one 0 is enough
    return pa.table({"chunk": chunk["chunk"], "sequence": pa.array([sequence.tobytes()], pa.binary())})


def _filter_rows(chunk: int, counted: QuotientFilter, bits: int, parts: int) -> pa.RecordBatch:
    rows = [(route, part.dump(bits - parts)) for route, part in counted.slices(bits, parts)]
    return pa.record_batch({"route": pa.array([r for r, _ in rows], pa.int32()),
                            "chunk": pa.array([chunk] * len(rows), pa.int64()),
                            "filter": pa.array([f for _, f in rows], pa.binary())})


def _pair_keys(sequence: np.ndarray, word_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(where pairs of frequent words stand, their keys)"""
    at = np.flatnonzero((sequence[:-1] > 0) & (sequence[1:] > 0))
    return at, sequence[at].astype(np.uint64) << np.uint64(word_bits) | sequence[at + 1]


def _count_pairs(batches, word_bits: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, sequence in zip(batch["chunk"].to_pylist(), batch["sequence"]):
            _, keys = _pair_keys(np.frombuffer(sequence.as_buffer(), np.uint32), word_bits)
            yield _filter_rows(chunk, QuotientFilter.of(keys, 2 * word_bits), 2 * word_bits, parts)


def _merge(route: int, group: pa.Table, bits: int, least: int, tell: bool) -> pa.Table:
    """The frequent keys of a route as a filter for all chunks and, if ``tell``,
    one for each chunk with those it holds, counted by their place in the first."""
    filters = [QuotientFilter.load(f.as_buffer().to_pybytes(), bits) for f in group["filter"]]
    total = merged(filters)
    often = total.counts >= least
    frequent = QuotientFilter(total.keys[often], total.counts[often])
    rows = [(ALL_CHUNKS, frequent)] if len(frequent.keys) else []
    for chunk, own in zip(group["chunk"].to_pylist(), filters if tell and rows else []):
        at = np.minimum(np.searchsorted(frequent.keys, own.keys), len(frequent.keys) - 1)
        at = at[frequent.keys[at] == own.keys]
        if len(at):
            rows.append((chunk, QuotientFilter(frequent.keys[at], at)))
    return pa.table({"route": pa.array([route] * len(rows), pa.int32()), "chunk": pa.array([c for c, _ in rows], pa.int64()),
                     "filter": pa.array([f.dump(bits) for _, f in rows], pa.binary())})


def _count_longer(chunk: pa.Table, told: pa.Table, word_bits: int, parts: int, rank_bits: int,
                  second_bits: int, bits: int, longer_parts: int) -> pa.Table:
    """Three words as a pair and a word, four as two pairs.  Pairs have numbers
    from ``2 ** word_bits`` on, which keeps the two apart."""
    if not chunk.num_rows or not told.num_rows:
        return pa.table({"route": pa.array([], pa.int32()), "chunk": pa.array([], pa.int64()),
                         "filter": pa.array([], pa.binary())})
    sequence = np.frombuffer(chunk["sequence"][0].as_buffer(), np.uint32)
    known, numbers = [], []
    for route, data in sorted(zip(told["route"].to_pylist(), told["filter"].to_pylist())):
        part = QuotientFilter.load(data, 2 * word_bits - parts)
        known.append(part.keys | np.uint64(route << (2 * word_bits - parts)))
        numbers.append(part.counts | route << rank_bits)
    known, numbers = np.concatenate(known), np.concatenate(numbers)
    at, keys = _pair_keys(sequence, word_bits)
    keys = permuted(keys, 2 * word_bits)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    pairs = np.full(len(sequence) + 3, -1)
    pairs[at] = np.where(known[place] == keys, numbers[place], -1)
    three = np.flatnonzero((pairs[:-1] >= 0) & (pairs[1:] >= 0))
    four = three[pairs[three + 2] >= 0]
    seconds = np.r_[sequence[three + 2], pairs[four + 2] + (1 << word_bits)]
    keys = (np.r_[pairs[three], pairs[four]] << second_bits | seconds).astype(np.uint64)
    return pa.Table.from_batches([_filter_rows(chunk["chunk"][0].as_py(), QuotientFilter.of(keys, bits), bits, longer_parts)])


def _listed(batches, bits: int, parts: int, rank_bits: int, second_bits: int) -> Iterator[pa.RecordBatch]:
    """The keys of merged filters, taken apart again."""
    for batch in batches:
        for route, data in zip(batch["route"].to_pylist(), batch["filter"].to_pylist()):
            part = QuotientFilter.load(data, bits - parts)
            keys = restored(part.keys | np.uint64(route << (bits - parts)), bits).astype(np.int64)
            yield pa.record_batch({
                "number": pa.array(np.arange(len(keys)) | route << rank_bits),
                "first": pa.array(keys >> second_bits), "second": pa.array(keys & ((1 << second_bits) - 1)),
                "a": pa.array(part.counts)})


LISTED = "number long, first long, second long, a long"


def _parts_for(entries: int, bits: int) -> int:
    """Leading bits that cut so many entries into ranges that a task can hold."""
    return min(bits - 1, max(6, (entries // ROUTE_PAIRS).bit_length()))


def frequent_phrases(texts: DataFrame, least: int, scratch: Scratch) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Of ``texts(lang, text)``: all words seen ``least`` times in their
    language, ``(number, lang, word, a)``, all runs of one to four of them that
    are as frequent, ``(numbers array<long>, a)``, and how many words each
    language has, ``(lang, n)``."""
    spark = texts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = scratch.keep_bucketed(texts.mapInArrow(
        _chunks, "chunk long, lang string, words array<string>, counts array<long>, sequence binary"), "chunk", buckets)
    held = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "held")).select(
        "chunk", "lang", F.col("place").cast("long").alias("place"), "held.words", "held.counts")
    counted = scratch.keep(held.groupBy("lang", "words").agg(F.sum("counts").alias("a")).filter(F.col("a") >= least))
    words = scratch.keep(with_sequence(counted, [F.col("lang"), F.col("words")], "number").select(
        "number", "lang", F.col("words").alias("word"), "a"))
    size = words.agg(F.max("number").alias("words"), F.sum("a").alias("seen")).first()
    word_bits = max(4, int(size["words"] or 0).bit_length())
    pair_bits = 2 * word_bits
    parts = _parts_for(size["seen"] or 0, pair_bits)

    numbers = scratch.keep(held.join(words.select("lang", F.col("word").alias("words"), "number"), ["lang", "words"])
                           .select("chunk", "place", "number"))
    sequences = scratch.keep_bucketed(chunks.select("chunk", "sequence").groupBy("chunk").cogroup(
        numbers.groupBy("chunk")).applyInArrow(_numbered, "chunk long, sequence binary"), "chunk", buckets)
    asked = sequences.mapInArrow(lambda b: _count_pairs(b, word_bits, parts), FILTERS)
    told = scratch.keep(asked.groupBy("route").applyInArrow(
        lambda key, g: _merge(key[0].as_py(), g, pair_bits - parts, least, True), FILTERS))
    for_all = told.filter(F.col("chunk") == ALL_CHUNKS)

    # how many leading bits the numbers of pairs need: their route, then their rank in it
    listed = scratch.keep(for_all.mapInArrow(lambda b: _listed(b, pair_bits, parts, 32, word_bits), LISTED))
    top = listed.agg(F.max(F.col("number").bitwiseAND(0xFFFFFFFF)).alias("rank"), F.sum("a").alias("seen")).first()
    rank_bits = max(1, int(top["rank"] or 0).bit_length())
    second_bits = max(word_bits, parts + rank_bits) + 1
    bits = parts + rank_bits + second_bits
    if max(word_bits, bits // 2) > 32:
        raise ValueError("more frequent words or pairs than 32 bits can number; raise the least count")
    longer_parts = _parts_for(2 * (top["seen"] or 0), bits)
    asked = (sequences.groupBy("chunk").cogroup(told.filter(F.col("chunk") != ALL_CHUNKS).groupBy("chunk"))
             .applyInArrow(lambda s, t: _count_longer(s, t, word_bits, parts, rank_bits, second_bits, bits, longer_parts),
                           FILTERS))
    longer = scratch.keep(asked.groupBy("route").applyInArrow(
        lambda key, g: _merge(key[0].as_py(), g, bits - longer_parts, least, False), FILTERS))
    longer = scratch.keep(longer.mapInArrow(lambda b: _listed(b, bits, longer_parts, 0, second_bits), LISTED))

    route = F.shiftright("number", 32)
    pairs = listed.select(F.shiftleft(route, rank_bits).bitwiseOR(F.col("number").bitwiseAND(0xFFFFFFFF)).alias("pair"),
                          F.array("first", "second").alias("numbers"), "a")
    begun = longer.join(pairs.select(F.col("pair").alias("first"), "numbers"), "first")
    is_word = F.col("second") < 1 << word_bits
    three = begun.filter(is_word).select(F.concat("numbers", F.array("second")).alias("numbers"), "a")
    four = begun.filter(~is_word).withColumn("pair", F.col("second") - (1 << word_bits)).join(
        pairs.select("pair", F.col("numbers").alias("rest")), "pair").select(F.concat("numbers", "rest").alias("numbers"), "a")
    phrases = words.select(F.array("number").alias("numbers"), "a")
    for more in (pairs.select("numbers", "a"), three, four):
        phrases = phrases.unionByName(more)
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)
    return words, scratch.keep(phrases), chunks.groupBy("lang").agg(F.sum(total).alias("n"))


def collocations(texts: DataFrame, least: int = LEAST_COUNT, best: int = BEST, scratch: Scratch | None = None) -> DataFrame:
    """The ``best`` phrases of each language in ``texts(lang string, text)``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and those into
    words at spaces and tabs, A-Z in lower case.  A phrase is two to four
    neighbouring words of a piece, seen ``a`` times, ``least`` or more.  Cut in
    two, its parts are seen ``l`` and ``r`` times, which scores
    floor(2000000 a / (l + r)); its weakest cut counts, the first of equals.
    A phrase inside a longer one that has 80 % of its count is left out.

    Returns ``lang``, ``rank`` (from 1, by falling score, falling ``a`` and
    phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``.  A null language is ``und``.  Null and empty texts have no
    words; repeated rows count each by itself.  Further columns are not read.
    """
    scratch = scratch or Scratch(texts.sparkSession, "phrases")
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words, phrases, totals = frequent_phrases(texts, least, scratch)
    candidates = phrases.filter(F.size("numbers") > 1)

    # every part that a cut gives is at least as frequent as the phrase, so it is listed too
    k = F.explode(F.sequence(F.lit(1), F.size("numbers") - 1)).alias("k")
    cuts = candidates.select("numbers", "a", k).select(
        "*", F.slice("numbers", F.lit(1), F.col("k")).alias("left"), F.expr("slice(numbers, k + 1, size(numbers))").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select(F.col("numbers").alias(side), F.col("a").alias(name)), side)
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    scored = cuts.groupBy("numbers", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""filter(flatten(transform(sequence(1, size(numbers)), i -> transform(
        sequence(2, size(numbers) - 1), n -> slice(numbers, i, n)))), p -> size(p) > 1)""")
    around = (candidates.filter(F.size("numbers") > 2).select(F.explode(inner).alias("numbers"), F.col("a").alias("outer"))
              .groupBy("numbers").agg(F.max("outer").alias("outer")))
    kept = scratch.keep(scored.join(around, "numbers", "left").filter(
        F.col("outer").isNull() | (F.col("outer").cast("decimal(38, 0)") * 100 < F.col("a") * INSIDE_PERCENT)))

    spelled = (kept.select("numbers", F.posexplode("numbers").alias("place", "number"))
               .join(words.select("number", "lang", "word"), "number").groupBy("numbers")
               .agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")))
    named = kept.join(spelled, "numbers").select(
        "lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # a language's phrases are ranked in parts first, so that none has to fit one task
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    ahead = named.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that characterise each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
