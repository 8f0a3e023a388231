"""Questions that every chunk of a corpus asks about all others.

A chunk is a few thousand documents.  It asks about each distinct 64-bit key
once, however often its documents hold it, so a word or passage that half the
corpus shares costs one question per chunk.  Questions travel packed, one row
per chunk and route (a range of keys), the answers return to their chunk, and
the texts themselves stay where they are: the chunks are stored in buckets,
which grouping by chunk reads without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksite.sources.store import Scratch

CHUNK_ROWS_LOG2 = 11
QUESTION = "route int, chunk long, keys binary, told binary"


def in_chunks(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` stored with a ``chunk`` column, ready for grouping by it."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.shiftright(F.monotonically_increasing_id(), CHUNK_ROWS_LOG2)
    return scratch.keep_bucketed(docs.withColumn("chunk", chunk), "chunk", buckets)


def route_bits(docs: DataFrame) -> int:
    """Enough routes to spread them evenly over the shuffle partitions."""
    return max(6, (4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length())


def questions(chunk: int, keys: np.ndarray, told: np.ndarray, bits: int,
              first_route: int = 0, narrow: bool = False) -> Iterator[tuple]:
    """Rows of QUESTION for sorted distinct ``keys`` and what the chunk tells
    about each.  ``narrow`` sends 32 of the bits that follow the route's."""
    routes = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.searchsorted(routes, np.arange((1 << bits) + 1))
    if narrow:
        keys = narrowed(keys, bits)
    for route in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[route], cuts[route + 1])
        yield int(route) + first_route, chunk, keys[part].tobytes(), told[part].tobytes()


def narrowed(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def table(rows, names: str) -> pa.Table:
    """An Arrow table from tuples, with columns like ``names`` declares."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(),
             "double": pa.float64(), "boolean": pa.bool_()}
    fields = [pa.field(*(lambda n, k: (n, kinds[k]))(*x.split())) for x in names.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def gathered(group: pa.Table, key_type, told_type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a route was asked, sorted by key: keys, told, asking chunk, and
    where each distinct key begins."""
    keys = [np.frombuffer(x, key_type) for x in group["keys"].to_pylist()]
    told = np.concatenate([np.frombuffer(x, told_type) for x in group["told"].to_pylist()])
    chunks = np.repeat(group["chunk"].to_numpy(), [len(x) for x in keys])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys, told, chunks = keys[order], told[order], chunks[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys, told, chunks, first


def answers(route: int, keys: np.ndarray, told: np.ndarray, chunks: np.ndarray) -> Iterator[tuple]:
    """Rows of QUESTION that take answers back, one per chunk."""
    order = np.argsort(chunks, kind="stable")
    keys, told, chunks = keys[order], told[order], chunks[order]
    cuts = np.flatnonzero(np.r_[True, chunks[1:] != chunks[:-1], True]) if len(chunks) else [0]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        yield route, int(chunks[lo]), keys[lo:hi].tobytes(), told[lo:hi].tobytes()


def received(group: pa.Table, key_type, told_type, bits: int = 0,
             narrow: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's answers, sorted by key.  With ``narrow`` the keys are the
    route followed by the 32 bits that were sent."""
    routes, keys = group["route"].to_pylist(), group["keys"].to_pylist()
    told = group["told"].to_pylist()
    order = sorted(range(len(routes)), key=routes.__getitem__)
    if not order:
        return np.zeros(0, np.uint64 if narrow else key_type), np.zeros(0, told_type)
    parts = [np.frombuffer(keys[i], key_type) for i in order]
    if narrow:
        parts = [p.astype(np.uint64) | np.uint64(routes[i] << 32) for i, p in zip(order, parts)]
    return np.concatenate(parts), np.concatenate([np.frombuffer(told[i], told_type) for i in order])


def looked_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in sorted ``known``, whether it is there) for each key."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def settle(asked: DataFrame, rule: Callable[[int, pa.Table], pa.Table], schema: str = QUESTION) -> DataFrame:
    """Answer each route's questions by ``rule(route, its questions)``."""
    return asked.groupBy("route").applyInArrow(
        lambda key, group: rule(key[0].as_py(), group), schema)
