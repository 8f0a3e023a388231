"""Packing documents into training sequences of one length.

A document longer than a sequence gives full sequences first; what is left of
it, and every shorter document, stays whole and shares a sequence with others.
These pieces are dealt into near-equal windows by Karmarkar and Karp's
differencing with many parts: the two most uneven partial partitions merge,
the fullest windows of one with the emptiest of the other, until one is left.
What exceeds a window is cut off and fills those with room; what then finds
none waits for a further window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from worksite.llm.bpe import SharedBpe, vocabulary_path

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Pieces are dealt together once they fill so many windows, so a task's memory stays bounded.
WINDOWS = 96


def difference(sizes: list[int], windows: int) -> list[tuple[int, object]]:
    """Deal pieces into ``windows`` near-equal windows: (total, tree of piece
    numbers) for each that holds anything, the fullest first."""
    # a partial partition: its filled windows, fullest first; the others are empty
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free = windows - len(one)
        joined = [*one, *other[:free]]
        # what finds no empty window goes to the least filled ones, the largest first
        for k, (size, pieces) in enumerate(other[free:] if free < len(other) else []):
            at = len(one) - 1 - k
            joined[at] = (one[at][0] + size, (one[at][1], pieces))
        joined.sort(key=lambda w: -w[0])
        uneven = joined[0][0] - (joined[-1][0] if len(joined) == windows else 0)
        serial += 1
        heapq.heappush(heap, (-uneven, serial, joined))
    return heap[0][2] if heap else []


def _pieces(tree: object) -> Iterator[int]:
    stack = [tree]
    while stack:
        top = stack.pop()
        if isinstance(top, tuple):
            stack.extend(top)
        else:
            yield top


class Piece(NamedTuple):
    document: int  # serial number in the task
    start: int
    length: int


def deal(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """(full windows, what found no room in them).  What exceeds a window is
    cut off and fills the windows with room."""
    windows = sum(p.length for p in pieces) // capacity
    if not windows:
        return [], pieces
    full, over = [], []
    for total, tree in difference([p.length for p in pieces], windows):
        window = sorted((pieces[i] for i in _pieces(tree)), key=lambda p: -p.length)
        while total > capacity:
            last = window.pop()
            left = max(0, last.length - (total - capacity))
            over.append(Piece(last.document, last.start + left, last.length - left))
            total -= last.length - left
            if left:
                window.append(last._replace(length=left))
        full.append((capacity - total, window))
    full += [(capacity, []) for _ in range(windows - len(full))]
    over.sort(key=lambda p: p.length)
    for room, window in sorted(full, key=lambda w: -w[0]):
        while room and over:
            piece = over.pop()
            if piece.length > room:
                over.append(Piece(piece.document, piece.start + room, piece.length - room))
                piece = piece._replace(length=room)
            window.append(piece)
            room -= piece.length
    return [window for _, window in full], over


def pack(documents: Iterator[np.ndarray], capacity: int = CAPACITY,
         windows: int = WINDOWS) -> Iterator[tuple[list[Piece], dict[int, np.ndarray]]]:
    """Sequences of pieces, and the ids of the documents they come from.  Only
    the last sequence can be short."""
    ids: dict[int, np.ndarray] = {}
    waiting: list[Piece] = []
    filled = 0
    for serial, document in enumerate(documents):
        ids[serial] = document
        whole = len(document) // capacity * capacity
        for start in range(0, whole, capacity):
            yield [Piece(serial, start, capacity)], ids
        if whole < len(document):
            waiting.append(Piece(serial, whole, len(document) - whole))
            filled += len(document) - whole
        else:
            del ids[serial]
        if filled >= windows * capacity:
            full, waiting = deal(waiting, capacity)
            for window in full:
                yield window, ids
            filled = sum(p.length for p in waiting)
            ids = {p.document: ids[p.document] for p in waiting}
    full, waiting = deal(waiting, capacity)
    for window in full:
        yield window, ids
    if waiting:
        yield waiting, ids


def pack_texts(texts: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``texts(id, text)`` in sequences of ``capacity`` ids.

    Ids come from the vocabulary at ``path``, and a document ends with id 1.
    Returns per piece: ``id``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where it lies there).

    Each task packs what it reads, so only its last sequence can be short.  Null
    and empty texts are packed as their end alone; repeated rows stay.
    """
    shared = SharedBpe(texts.sparkSession, path)
    texts = texts.select("id", "text")
    kind = texts.schema["id"].dataType
    kinds = [to_arrow_type(kind), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches):
        names, end = [], np.array([END_OF_DOCUMENT], "<u4")

        def documents():
            for _, part, found in shared.encoded(batches):
                names.extend(part["id"].to_pylist())
                for ids in found.rows():
                    yield np.concatenate([ids, end])

        first, rows = TaskContext.get().partitionId() << 32, []
        for sequence, (pieces, ids) in enumerate(pack(documents(), capacity)):
            offset = 0
            for p in pieces:
                own = ids[p.document]
                rows.append((names[p.document], p.start, p.length, own[p.start:p.start + p.length].tobytes(),
                             len(own), first + sequence, offset))
                offset += p.length
            if len(rows) >= 1024:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    def batch(rows):
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                               ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return texts.mapInArrow(run, f"id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_texts(docs.select(F.col("doc_id").alias("id"), "text"), vocabulary_path(tokenizer_dir))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
