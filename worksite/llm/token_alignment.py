"""Aligning the tokens of two vocabularies over the same texts.

Tokens of both sides end at byte offsets of the text.  Most stretches are
one-to-one: the end arrays agree when one is read at a fixed shift of the other.
Such a stretch is jumped by comparing slices of doubling length; where it breaks
off, the ends are merged one by one until both sides end together again, which
gives the shift of the next stretch.

Texts are aligned in chunks.  A chunk encodes and aligns each distinct run of text
between spaces once, all of them in a row.  Only the links are stored: which pair
of ids, and whether either token is still that of the link before.  How often a pair is
linked in the whole corpus is asked for once per chunk, so a pair that every
text holds costs one question per chunk.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from worksite.llm.exchange import QUESTION, answers, gathered, questions, settle, table
from worksite.llm.words import mix, text_buffer
from worksite.sources.store import Scratch

#: How the byte-level vocabulary splits text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token of either side reaches over a space that follows something else.
CUT = re.compile(r" (?<=\S )(?!\Z)")
CHUNK_BYTES = 4 << 20
#: Runs that are encoded as one text.
TOGETHER = 256
#: Pairs that one task settles at a time.
ROUTE_PAIRS = 1 << 21
SAME_A, SAME_B = np.uint32(1 << 31), np.uint32(1 << 30)
PLACE = np.uint32((1 << 30) - 1)
BITS_B = np.uint64(32)
CHUNK = "chunk long, n_pairs long, pairs binary, times binary, links binary, sizes binary, ids {}"


class Tokenizers:
    """Both vocabularies, with the bytes that each id stands for."""

    def __init__(self, ranks: bytes, model: bytes):
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.one = tiktoken.Encoding("one", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.other = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(known.values()) + 1)
        for part, i in known.items():
            self.bytes_a[i] = part
        self.bytes_b = [self._piece(i) for i in range(self.other.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t], np.int64) for t in (self.bytes_a, self.bytes_b))

    def _piece(self, i: int) -> bytes:
        piece = self.other.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.other.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both sides; nothing where a side doesn't give the bytes back."""
        a, b = self.one.encode_ordinary(" " + text), self.other.encode(text)
        whole = (" " + text).encode()
        same = (b"".join(map(self.bytes_b.__getitem__, b)) == whole
                and b"".join(map(self.bytes_a.__getitem__, a)) == whole)
        return (a, b) if same else None

    def encode_runs(self, runs: list[str]) -> Iterator[tuple[list[str], tuple[list[int], list[int]] | None]]:
        """Encode runs that :data:`CUT` gave, together where possible."""
        closed = [r for r in runs if not r[-1].isspace()]
        alone = [r for r in runs if r[-1].isspace()]
        for lo in range(0, len(closed), TOGETHER):
            part = closed[lo:lo + TOGETHER]
            together = self.encode(" ".join(part))
            if together:
                yield part, together
            else:
                alone += part
        for run in alone:
            yield [run], self.encode(run)


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all tokens that share bytes, in text order.
    Both sides' ends ascend strictly and finish together."""
    raw_a, raw_b = ends_a.tobytes(), ends_b.tobytes()
    a, b, n = ends_a.tolist(), ends_b.tolist(), len(ends_a)
    stretches: list[tuple[int, int, int]] = []
    met_a: list[int] = []
    met_b: list[int] = []
    i = shift = 0
    while i < n:
        j = i + shift
        x, y = a[i], b[j]
        if x == y:
            # 8 bytes an end: compare 1, 2, 4... further ends, then halve down to where they differ
            at, other, step = 8 * i + 8, 8 * j + 8, 8
            while raw_a[at:at + step] == raw_b[other:other + step] and at < 8 * n:
                at, other, step = at + step, other + step, 2 * step
            while step > 8:
                step >>= 1
                if raw_a[at:at + step] == raw_b[other:other + step]:
                    at, other = at + step, other + step
            end = min(at >> 3, n)
            stretches.append((i, j, end - i))
            i = end
        else:
            while True:
                met_a.append(i)
                met_b.append(j)
                if x < y:
                    i += 1
                    x = a[i]
                elif y < x:
                    j += 1
                    y = b[j]
                else:
                    break
            i += 1
            shift = j + 1 - i
    first, second, size = np.array(stretches, np.int64).reshape(-1, 3).T
    run = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    one = np.r_[np.repeat(first, size) + run, np.array(met_a, np.int64)]
    two = np.r_[np.repeat(second, size) + run, np.array(met_b, np.int64)]
    places = np.full(len(ends_a) + len(ends_b), -1)  # each link lies on a diagonal of its own
    places[one + two] = one
    at = np.flatnonzero(places >= 0)
    return places[at], at - places[at]


class Links(NamedTuple):
    """The links of distinct runs, one run after the other."""
    pairs: np.ndarray    # both ids
    flags: np.ndarray    # whether a token is still that of the link before
    begin: np.ndarray    # where each run's links begin; one longer than the runs
    good: np.ndarray     # whether both sides give the run's bytes back


def linked_runs(tokenizers: Tokenizers, runs: dict[str, int]) -> Links:
    """Align the runs, which ``runs`` numbers from 0 on."""
    ids_a, ids_b, order, sizes = [], [], [], []
    good = np.zeros(len(runs), bool)
    for names, found in tokenizers.encode_runs(list(runs)):
        if found:
            ids_a += found[0]
            ids_b += found[1]
            order += [runs[name] for name in names]
            sizes += [len(name.encode()) + 1 for name in names]
    order = np.array(order, np.int64)
    good[order] = True
    a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
    ends_a = np.cumsum(tokenizers.sizes_a[a])
    one, two = overlaps(ends_a, np.cumsum(tokenizers.sizes_b[b]))
    pairs = a[one].astype(np.uint64) << BITS_B | b[two].astype(np.uint64)
    flags = np.zeros(len(one), np.uint32)
    flags[1:] = (one[1:] == one[:-1]) * SAME_A + (two[1:] == two[:-1]) * SAME_B
    # back into the order of the runs' numbers
    last = np.searchsorted(one, np.searchsorted(ends_a, np.cumsum(sizes), "right"))
    begin, count = np.r_[0, last[:-1]], np.diff(last, prepend=0)
    starts, counts = np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
    starts[order], counts[order] = begin[:len(order)], count
    at = _spread(starts, counts)
    return Links(pairs[at], flags[at], np.r_[0, np.cumsum(counts)], good)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of slices, given where each begins and how long it is."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _chunk(tokenizers: Tokenizers, number: int, part: pa.RecordBatch, id_type: pa.DataType) -> pa.RecordBatch:
    runs: dict[str, int] = {}
    texts = [[runs.setdefault(r, len(runs)) for r in CUT.split(text)] if text else [] for text in part["text"].to_pylist()]
    links = linked_runs(tokenizers, runs)
    sequence = np.fromiter(chain.from_iterable(texts), np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    lost = np.zeros(len(texts), bool)
    lost[owner[~links.good[sequence]]] = True  # one run that doesn't come back spoils its text
    sequence, owner = sequence[~lost[owner]], owner[~lost[owner]]
    # spread over routes by mixing, which can be undone
    known, places = np.unique(mix(links.pairs), return_inverse=True)
    counts = np.diff(links.begin)[sequence]
    found = (links.flags | places.astype(np.uint32))[_spread(links.begin[sequence], counts)]
    times = np.bincount(found & PLACE, minlength=len(known))
    planes = np.ascontiguousarray(found.view(np.uint8).reshape(-1, 4).T)  # like bytes together compress better
    sizes = np.bincount(owner, counts, minlength=len(texts)).astype(np.int64)
    return pa.record_batch({
        "chunk": pa.array([number], pa.int64()), "n_pairs": pa.array([len(known)], pa.int64()),
        "pairs": pa.array([known.tobytes()], pa.binary()),
        "times": pa.array([times.astype(np.uint32).tobytes()], pa.binary()),
        "links": pa.array([planes.tobytes()], pa.binary()), "sizes": pa.array([sizes.tobytes()], pa.binary()),
        "ids": pa.array([part["id"].to_pylist()], pa.list_(id_type))})


def _aligned(batches, load, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    tokenizers, number = load(), TaskContext.get().partitionId() << 32
    for batch in batches:
        offsets, lo = text_buffer(batch["text"])[1], 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1)
            yield _chunk(tokenizers, number, batch.slice(lo, hi - lo), id_type)
            number, lo = number + 1, hi


def _ask(batches, bits: int):
    for batch in batches:
        for row in batch.to_pylist():
            rows = questions(row["chunk"], np.frombuffer(row["pairs"], np.uint64),
                             np.frombuffer(row["times"], np.uint32), bits)
            yield from table(rows, QUESTION).to_batches()


def _undo_shift(h: np.ndarray, by: int) -> np.ndarray:
    """The x with ``h == x ^ (x >> by)``."""
    out = h
    for _ in range(64 // by):
        out = h ^ (out >> np.uint64(by))
    return out


def unmix(h: np.ndarray) -> np.ndarray:
    """The inverse of :func:`worksite.llm.words.mix`."""
    h = _undo_shift(h, 31) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    h = _undo_shift(h, 27) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return _undo_shift(h, 30)


def _count(route: int, group: pa.Table) -> pa.Table:
    """Back to each chunk: the corpus-wide counts of its pairs, in the order it
    asked.  Chunk -1 gets the highest count of each b id in this route."""
    keys, told, chunks, first = gathered(group, np.uint64, np.uint32)
    totals = np.add.reduceat(told.astype(np.int64), first)
    counts = np.repeat(totals, np.diff(np.r_[first, len(keys)]))
    b = (unmix(keys[first]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.lexsort((totals, b))
    last = np.flatnonzero(np.r_[b[order][1:] != b[order][:-1], True])
    best = order[last]
    rows = [(r, c, b"", t) for r, c, _, t in answers(route, keys, counts, chunks)]
    return table([*rows, (route, -1, b[best].tobytes(), totals[best].tobytes())], QUESTION)


def _highest(batches):
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.record_batch({"b": pa.array(np.frombuffer(row["keys"], np.int64)),
                                   "n": pa.array(np.frombuffer(row["told"], np.int64))})


class _Names:
    """Ids as text, each with what may follow it."""

    def __init__(self, size_a: int, size_b: int):
        self.names = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;"))
                      for mark in marks for i in range(size)]
        self.size_a, self.size_b = size_a, size_b

    def of_groups(self, a: np.ndarray, b: np.ndarray, same_a: np.ndarray, same_b: np.ndarray,
                  offsets: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text, from its links."""
        n = len(a)
        new = ~(same_a | same_b)                  # a link that shares neither token opens a group
        ends = np.flatnonzero(np.r_[new[1:], True]) if n else np.zeros(0, np.int64)
        group = np.cumsum(new) - 1
        tokens_a, tokens_b = np.flatnonzero(~same_a), np.flatnonzero(~same_b)
        before_a, before_b = np.r_[0, np.cumsum(~same_a)], np.r_[0, np.cumsum(~same_b)]
        last_a = np.zeros(len(tokens_a), bool)
        last_a[before_a[ends + 1] - 1] = True
        last_b = np.zeros(len(tokens_b), bool)
        last_b[before_b[ends + 1] - 1] = True
        starts = np.r_[0, ends[:-1] + 1] if n else ends
        codes = np.zeros(len(tokens_a) + len(tokens_b), np.int64)
        # within a group all a tokens stand before its b tokens
        codes[np.arange(len(tokens_a)) + before_b[starts][group[tokens_a]]] = a[tokens_a] + last_a * self.size_a
        codes[np.arange(len(tokens_b)) + before_a[ends + 1][group[tokens_b]]] = (
            b[tokens_b] + last_b * self.size_b + 2 * self.size_a)
        cuts = (before_a + before_b)[offsets].tolist()
        texts = list(map(self.names.__getitem__, codes.tolist()))
        return ["".join(texts[lo:hi])[:-1] for lo, hi in zip(cuts[:-1], cuts[1:])]


def _described(chunks: pa.Table, told: pa.Table, best: np.ndarray, names: _Names) -> pa.Table:
    row = chunks.to_pylist()[0]
    pairs = unmix(np.frombuffer(row["pairs"], np.uint64))
    by_route = sorted(zip(told["route"].to_pylist(), told["told"].to_pylist()))
    counts = np.frombuffer(b"".join(t for _, t in by_route), np.int64)
    links = np.ascontiguousarray(np.frombuffer(row["links"], np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    place, same_a, same_b = (links & PLACE).astype(np.int64), (links & SAME_A) > 0, (links & SAME_B) > 0
    ids_a, ids_b = (pairs >> BITS_B).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    is_best = counts == best[ids_b] if len(pairs) else counts > 0
    offsets = np.r_[0, np.cumsum(np.frombuffer(row["sizes"], np.int64))]

    def per_text(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][offsets]), pa.int64())
    groups = []
    for lo in range(0, len(offsets) - 1, 256):  # a few texts at a time, which bounds the lists it takes
        own = offsets[lo:lo + 257]
        cut = slice(own[0], own[-1])
        groups += names.of_groups(ids_a[place[cut]], ids_b[place[cut]], same_a[cut], same_b[cut], own - own[0])
    return pa.table({
        "id": chunks["ids"].combine_chunks().flatten(), "n_a": per_text(~same_a), "n_b": per_text(~same_b),
        "n_groups": per_text(~(same_a | same_b)), "n_links": pa.array(np.diff(offsets), pa.int64()),
        "n_best": per_text(is_best[place]), "count_sum": per_text(counts[place]),
        "groups": pa.array(groups, pa.string())})


def aligned_tokens(texts: DataFrame, ranks_path: str, model_path: str, scratch: Scratch | None = None) -> DataFrame:
    """How the tokens of two vocabularies lie over ``texts(id, text)``.

    Side a encodes a space and the text with the byte-level ranks at
    ``ranks_path``, side b the text, before which it puts a space itself, with
    the piece model at ``model_path``; strings of special tokens are plain
    text.  Byte offsets at which tokens of both sides end cut them into groups.
    Two tokens are linked when they share bytes, and a pair of ids counts once
    for each of its links in all texts.

    Returns per row: ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair has the highest count of all pairs
    with its b id), ``count_sum`` (their counts, summed over links) and
    ``groups`` (``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that one side can't give back byte by byte,
    have no tokens: zeros and an empty string.  Repeated rows stay, and count,
    each by itself.  Further columns are not read.
    """
    spark = texts.sparkSession
    scratch = scratch or Scratch(spark, "token-alignment")
    files = []
    for path in (ranks_path, model_path):
        with open(path, "rb") as file:
            files.append(file.read())
    files = spark.sparkContext.broadcast(files)  # two vocabulary files, about a megabyte
    texts = texts.select("id", "text")
    kind = texts.schema["id"].dataType
    id_type = to_arrow_type(kind)
    chunks = texts.mapInArrow(lambda b: _aligned(b, lambda: Tokenizers(*files.value), id_type),
                              CHUNK.format(f"array<{kind.simpleString()}>"))
    chunks = scratch.keep_bucketed(chunks, "chunk", int(spark.conf.get("spark.sql.shuffle.partitions")))
    asked = chunks.agg(F.sum("n_pairs")).first()[0] or 0
    bits = max(6, (asked // ROUTE_PAIRS).bit_length())
    counted = scratch.keep(settle(chunks.select("chunk", "pairs", "times").mapInArrow(
        lambda b: _ask(b, bits), QUESTION), _count))
    highest = (counted.filter("chunk = -1").select("keys", "told").mapInArrow(_highest, "b long, n long")
               .groupBy("b").agg(F.max("n").alias("n")).collect())  # one row per id of the vocabulary at most
    best = np.zeros(max((r.b for r in highest), default=0) + 1, np.int64)
    for r in highest:
        best[r.b] = r.n
    shared = spark.sparkContext.broadcast(best)
    names: list[_Names] = []

    def describe(own: pa.Table, told: pa.Table) -> pa.Table:
        if not names:
            sizes = Tokenizers(*files.value)
            names.append(_Names(len(sizes.bytes_a), len(sizes.bytes_b)))
        return _described(own, told, shared.value, names[0])
    return (chunks.groupBy("chunk").cogroup(counted.filter("chunk >= 0").groupBy("chunk"))
            .applyInArrow(describe, f"id {kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
                                    "n_best long, count_sum long, groups string"))


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document, how the tokens of a byte-level and a piece vocabulary
    correspond, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = aligned_tokens(docs.select(F.col("doc_id").alias("id"), "text"),
                           os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
