"""Byte-pair encoding with a vocabulary read from a tokenizer file.

Only distinct words are encoded.  Words of one length are encoded together:
each keeps a contiguous array of its parts and one of the ranks of adjacent
parts.  Every step finds each word's least rank, joins the two parts there by
deleting the boundary between them, and looks up the two ranks next to it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from worksite.llm.words import text_buffer

REMEMBERED_WORDS = 400_000
LONG_WORD = 64
#: Signs that can stand between runs of text, as long as no run holds them.
MARKS = [chr(i) for i in (1, 2, 3, 4, 5, 6, 7, 8, 0xE000, 0xE001)]
#: Texts are encoded side by side up to so many bytes.
PART_BYTES = 2 << 20
NO_RANK = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable ones stand for themselves, the others follow from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class Ragged(NamedTuple):
    """Rows of different lengths in one array."""
    values: np.ndarray
    offsets: np.ndarray  # where each row begins; one longer than the rows

    def taken(self, rows: np.ndarray) -> Ragged:
        """The given rows, in that order."""
        sizes = np.diff(self.offsets)[rows]
        offsets = np.r_[0, np.cumsum(sizes)]
        return Ragged(self.values[np.arange(offsets[-1]) + np.repeat(self.offsets[rows] - offsets[:-1], sizes)], offsets)

    def extended(self, more: Ragged) -> Ragged:
        return Ragged(np.r_[self.values, more.values], np.r_[self.offsets, self.offsets[-1] + more.offsets[1:]])

    def rows(self) -> list[np.ndarray]:
        cuts = self.offsets.tolist()
        return [self.values[lo:hi] for lo, hi in zip(cuts[:-1], cuts[1:])]


class WordBpe:
    """Encodes and decodes with a lower-casing byte-level vocabulary that
    marks word ends, given as the text of its JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.names = {i: name for name, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.names |= {i: name for name, i in self.special.items()}
        self.pattern = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.marks = pa.array(list(self.special), pa.string())
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        left, right, joined = np.array(pairs, np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks, self.joined = keys[order], order.astype(np.int32), joined.astype(np.int32)
        self.decimals = list(map(str, range(max(self.names) + 1)))
        self.words = pa.array([], pa.string())  # encoded so far
        self.ids = Ragged(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def _encode_equal(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words whose bytes are the rows of ``raw``: (ids, how many of
        each row count)."""
        parts = self.inner[raw]
        parts[:, -1] = self.last[raw[:, -1]]
        ids, sizes = np.zeros(raw.shape, np.uint32), np.zeros(len(raw), np.int64)
        names = np.arange(len(raw))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(names):
            width = parts.shape[1]
            least = ranks.argmin(axis=1) if width > 1 else np.zeros(len(names), np.int64)
            rows = np.arange(len(names))
            done = ranks[rows, least] == NO_RANK if width > 1 else np.ones(len(names), bool)
            if done.any():
                ids[names[done], :width], sizes[names[done]] = parts[done], width
                names, parts, ranks, least = names[~done], parts[~done], ranks[~done], least[~done]
                rows = np.arange(len(names))
                if not len(names):
                    break
            parts[rows, least] = self.joined[ranks[rows, least]]
            keep = np.ones(parts.shape, bool)
            keep[rows, least + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[rows, least] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            before, after = np.flatnonzero(least > 0), np.flatnonzero(least < width - 2)
            at = least[before]
            ranks[before, at - 1] = self._rank(parts[before, at - 1], parts[before, at])
            at = least[after]
            ranks[after, at] = self._rank(parts[after, at], parts[after, at + 1])
        return ids, sizes

    def _encode_long(self, raw: np.ndarray) -> np.ndarray:
        """One long word: all places of the least rank are joined at once, which
        gives the same parts, as no rank uses a part that a greater one makes."""
        parts = self.inner[raw]
        parts[-1] = self.last[raw[-1]]
        while len(parts) > 1:
            ranks = self._rank(parts[:-1], parts[1:])
            least = ranks.min()
            if least == NO_RANK:
                break
            at = np.flatnonzero(ranks == least)
            run = np.cumsum(np.r_[True, np.diff(at) > 1])  # of places that overlap: every second one, from the left
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            parts[at] = self.joined[least]
            parts = np.delete(parts, at + 1)
        return parts

    def _learn(self, words: pa.Array) -> Ragged:
        """Encode distinct words."""
        data, offsets = text_buffer(words)
        widths = np.diff(offsets)
        found, rows, sizes = [], [], np.zeros(len(words), np.int64)
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            if width > LONG_WORD:
                for i in own.tolist():
                    found.append(self._encode_long(data[offsets[i]:offsets[i + 1]]).astype(np.uint32))
                    rows.append(np.full(len(found[-1]), i))
                    sizes[i] = len(found[-1])
            else:
                ids, sizes[own] = self._encode_equal(data[offsets[own][:, None] + np.arange(width)])
                found.append(ids[np.arange(width) < sizes[own][:, None]])
                rows.append(np.repeat(own, sizes[own]))
        if not found:
            return Ragged(np.zeros(0, np.uint32), np.zeros(1, np.int64))
        order = np.argsort(np.concatenate(rows), kind="stable")
        return Ragged(np.concatenate(found)[order], np.r_[0, np.cumsum(sizes)])

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode distinct words; those of earlier texts are remembered."""
        at = pc.index_in(words, self.words)
        new = words.filter(at.is_null())
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words, self.ids = words, self._learn(words)
            return self.ids
        first = len(self.words)
        self.words = pa.concat_arrays([self.words, new])
        self.ids = self.ids.extended(self._learn(new))
        places = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(first, len(self.words))
        return self.ids.taken(places)

    def _encode_runs(self, runs: pa.Array) -> Ragged:
        """Encode distinct runs of text between spaces, which no word crosses."""
        special = np.flatnonzero(pc.is_in(runs, self.marks).to_numpy(zero_copy_only=False))
        for mark in MARKS:  # split all at once, with a sign after each run that stands as a word of its own
            joined = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), f" {mark} ")[0].as_py()
            if joined.count(mark) == len(runs) - 1:
                words = pa.array(self._split(f"{joined} {mark}"), pa.string())
                ends = np.flatnonzero(pc.equal(words, mark).to_numpy(zero_copy_only=False))
                counts = np.diff(ends, prepend=-1) - 1
                words = words.filter(pc.not_equal(words, mark))
                break
        else:
            found = list(map(self._split, runs.to_pylist()))
            counts = np.array([len(f) for f in found], np.int64)
            words = pa.array([w for f in found for w in f], pa.string())
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).taken(words.indices.to_numpy().astype(np.int64))
        ids = Ragged(ids.values, ids.offsets[np.r_[0, np.cumsum(counts)]])
        if len(special):
            own = [self.special[runs[i].as_py()] for i in special.tolist()]
            ids = ids.extended(Ragged(np.array(own, np.uint32), np.arange(len(own) + 1)))
            places = np.arange(len(runs))
            places[special] = len(runs) + np.arange(len(own))
            ids = ids.taken(places)
        return ids

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.pattern.findall(text.lower())

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        for name in self.special:
            texts = pc.replace_substring(texts, name, f" {name} ")
        split = pc.split_pattern(texts, " ")
        runs = split.flatten().dictionary_encode()
        ids = self._encode_runs(runs.dictionary).taken(runs.indices.to_numpy().astype(np.int64))
        begin = split.offsets.to_numpy()
        return Ragged(ids.values, ids.offsets[begin - begin[0]])

    def decode(self, ids: np.ndarray) -> str:
        """The parts as the vocabulary writes them, joined by spaces."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


class SharedBpe:
    """A vocabulary that the driver reads once and tasks build when they need
    it.  It goes with its task, so that idle workers hold no memory."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encoded(self, batches) -> Iterator[tuple[WordBpe, pa.RecordBatch, Ragged]]:
        """(vocabulary, rows, ids of their ``text``) for a few rows at a time."""
        bpe = None
        for part in small_batches(batches):
            bpe = bpe or WordBpe(self.definition.value)
            yield bpe, part, bpe.encode(part["text"])
        del bpe
        pa.default_memory_pool().release_unused()


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def small_batches(batches, size: int = PART_BYTES):
    """Slices whose column ``text`` holds about ``size`` bytes."""
    for batch in batches:
        offsets, lo = text_buffer(batch["text"])[1], 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def encode_texts(texts: DataFrame, path: str) -> DataFrame:
    """``texts(id, text)`` with ``ids array<int>``, by the vocabulary at
    ``path``.  Null and empty texts have no ids; repeated rows stay."""
    shared = SharedBpe(texts.sparkSession, path)

    def run(batches):
        for _, part, ids in shared.encoded(batches):
            yield pa.record_batch({"id": part["id"], "text": part["text"], "ids": pa.ListArray.from_arrays(
                pa.array(ids.offsets, pa.int32()), pa.array(ids.values.view(np.int32)))})
    texts = texts.select("id", "text")
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, text string, ids array<int>")


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digests of every document's ids and of the text they decode to."""
    shared = SharedBpe(spark, vocabulary_path(tokenizer_dir))

    def run(batches):
        for bpe, part, found in shared.encoded(batches):
            ids = found.rows()
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([sha256(" ".join(map(bpe.decimals.__getitem__, x.tolist())).encode()).hexdigest() for x in ids]),
                "decoded_sha256": pa.array([sha256(bpe.decode(x).encode()).hexdigest() for x in ids])})
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
