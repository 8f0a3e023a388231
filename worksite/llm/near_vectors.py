"""Linking near-equal embeddings through small-world graphs.

Equal vectors stand as one.  The others are dealt into shards, each with a
graph of its own.  Blocks of vectors then search every shard, many blocks for
each copy of a graph that is sent; each search
audits itself on some of its queries and on turned copies of the shard's own
vectors, and widens its beam until it finds what a comparison with the whole
shard finds.  Only counts and a spanning forest of
the links leave a search, so a crowd of mutual neighbours costs rows in
proportion to its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksite.llm.vector_index import SmallWorld
from worksite.operators.graph import smallest_reachable
from worksite.sources.store import Scratch

#: A shard's graph must fit into a worker; more vectors make more shards.
SHARD_VECTORS = 100_000
LEAST_SHARDS = 8
BLOCK_VECTORS = 4096
#: Blocks that share one copy of a shard's graph, and the least number of copies.
BLOCKS_TOGETHER = 16
LEAST_COPIES = 4
SEARCHED_TOGETHER = 256
AUDITED = 64
LEAST_RECALL = 0.98
FIRST_BEAM = 16


def _unit_rows(group: pa.Table) -> np.ndarray:
    rows = pc.list_flatten(group["vector"]).to_numpy().reshape(len(group), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(group: pa.Table, key: str, data: bytes) -> pa.Table:
    return pa.table({key: group[key][:1], "ids": pa.array([group["id"].to_numpy().tobytes()], pa.binary()),
                     "copies": pa.array([group["copies"].to_numpy().tobytes()], pa.binary()),
                     "data": pa.array([data], pa.binary())})


def _turned(vectors: np.ndarray, least: float) -> np.ndarray:
    """Copies of unit vectors, turned by angles spread over what a link allows."""
    cosines = (least + (1 - least) * (np.arange(len(vectors)) + 0.5) / len(vectors))[:, None]
    aside = np.random.default_rng(1).standard_normal(vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    turned = cosines * vectors + np.sqrt(1 - cosines ** 2) * aside
    return turned / np.linalg.norm(turned, axis=1, keepdims=True)


def _spread(n: int) -> np.ndarray:
    return np.linspace(0, n - 1, min(AUDITED, n)).astype(int)


def _beam(world: SmallWorld, queries: np.ndarray, ids: np.ndarray, others: np.ndarray, least: float) -> int:
    """The beam that finds the links of some queries, not counting a vector's
    match with itself, and the origins of turned copies of the shard's own
    vectors, which have a partner even where links are rare."""
    some, origins = _spread(len(queries)), _spread(len(world.exact))
    audited, names, turned = queries[some], ids[some], _turned(world.exact[origins], least)
    true = np.count_nonzero((audited @ world.exact.T >= least) & (names[:, None] != others))
    beam = FIRST_BEAM
    while beam < len(world.exact):
        at, node = world.within(audited, least, beam)
        copy, origin = world.within(turned, least, beam)
        if (np.count_nonzero(names[at] != others[node]) >= LEAST_RECALL * true
                and np.count_nonzero(origins[copy] == origin) >= LEAST_RECALL * len(origins)):
            break
        beam *= 2
    return beam


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge for each node, connecting what edges (a, b) connect."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = label != np.arange(len(nodes))
    return nodes[tied], nodes[label[tied]]


def _links(world: SmallWorld, queries: np.ndarray, ids: np.ndarray, others: np.ndarray, copies: np.ndarray,
           least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors each query links to, and a forest of the links, with
    the beam that the audit asks for.  Links are held for a few queries at a time."""
    beam = _beam(world, queries, ids, others, least)
    counts = np.zeros(len(ids), np.int64)
    a = b = np.zeros(0, np.int64)
    for lo in range(0, len(queries), SEARCHED_TOGETHER):
        at, node = world.within(queries[lo:lo + SEARCHED_TOGETHER], least, beam)
        other = ids[at + lo] != others[node]
        at, node = at[other] + lo, node[other]
        np.add.at(counts, at, copies[node])
        if len(at):
            a, b = _forest(np.r_[a, ids[at]], np.r_[b, others[node]])
    return counts, a, b


def _search(batches, least: float):
    for batch in batches:
        for row in batch.to_pylist():
            world = SmallWorld.load(row["world"])
            ids, others = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["shard_ids"], np.int64)
            copies = np.frombuffer(row["shard_copies"], np.int64)
            queries = np.frombuffer(row["data"], np.float64).reshape(len(ids), -1)
            counts, a, b = _links(world, queries, ids, others, copies, least)
            some = np.flatnonzero(counts)
            yield pa.record_batch({"a": pa.array(np.r_[ids[some], a]), "b": pa.array(np.r_[ids[some], b]),
                                   "links": pa.array(np.r_[counts[some], np.zeros(len(a), np.int64)])})


def _search_shard(blocks: pa.Table, shard: pa.Table, least: float) -> pa.Table:
    """Search one shard, if it has vectors, with one block after another."""
    def rows():
        for at in range(len(blocks) if len(shard) else 0):
            row = blocks.slice(at, 1)
            for name in ("shard_ids", "shard_copies", "world"):
                row = row.append_column(name, shard[name])
            yield row
    return pa.Table.from_batches(_search(rows(), least), pa.schema([(c, pa.int64()) for c in ("a", "b", "links")]))


def near_vectors(vectors: DataFrame, least: float = 0.9, scratch: Scratch | None = None) -> DataFrame:
    """Groups of ``vectors(id long, vector array)`` that a cosine of ``least``
    or more connects, in double precision.

    Returns per row ``id``, ``n_links`` (other vectors linked directly) and
    ``group`` (the smallest id that links lead to, its own included).  Vectors
    that are null, empty or zero, or hold null, infinite or undefined
    components, are linked with nothing, as are vectors of different lengths.
    Ids must be unique and not null.
    """
    spark = vectors.sparkSession
    scratch = scratch or Scratch(spark, "near-vectors")
    vector = F.transform("vector", lambda x: x.cast("double") + F.lit(0.0))  # -0.0 equals 0.0
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    given = scratch.keep(vectors.select("id", vector.alias("vector")).withColumn(
        "digest", F.when(usable, F.unhex(F.sha2(F.to_json(F.struct("vector")), 256)))))
    classes = (given.filter(F.col("digest").isNotNull()).groupBy("digest")
               .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    classes = scratch.keep(classes)
    sized = scratch.keep(given.join(classes.select(F.col("first").alias("id"), "copies"), "id")
                         .select("id", "vector", "copies", F.size("vector").alias("size")))

    results = []
    for size, count in sized.groupBy("size").count().collect():
        shards = max(LEAST_SHARDS, -(-count // SHARD_VECTORS))
        blocks = max(LEAST_SHARDS, -(-count // BLOCK_VECTORS))
        own = sized.filter(F.col("size") == size)
        place = F.xxhash64("id")
        index = scratch.keep(own.withColumn("shard", F.pmod(place, F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
            lambda g: _packed(g, "shard", SmallWorld(_unit_rows(g)).dump()),
            "shard int, ids binary, copies binary, data binary"))
        queries = own.withColumn("block", F.pmod(place, F.lit(blocks)).cast("int")).groupBy("block").applyInArrow(
            lambda g: _packed(g, "block", _unit_rows(g).tobytes()),
            "block int, ids binary, copies binary, data binary")
        copies = max(LEAST_COPIES, -(-blocks // BLOCKS_TOGETHER))

        def every(number: int):
            return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
        asking = queries.select("ids", "data", F.pmod("block", F.lit(copies)).alias("copy"), every(shards).alias("shard"))
        worlds = index.select("shard", F.col("ids").alias("shard_ids"), F.col("copies").alias("shard_copies"),
                              F.col("data").alias("world"), every(copies).alias("copy"))
        found = asking.groupBy("shard", "copy").cogroup(worlds.groupBy("shard", "copy")).applyInArrow(
            lambda blocks, shard: _search_shard(blocks, shard, least), "a long, b long, links long")
        results.append(scratch.keep(found))
    found = spark.createDataFrame([], "a long, b long, links long") if not results else results[0]
    for more in results[1:]:
        found = found.unionByName(more)

    links = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    groups = smallest_reachable(found.filter("a != b").select("a", "b"), scratch).select(
        F.col("node").alias("first"), F.col("component").alias("group"))
    told = scratch.keep(classes.join(links, "first", "left").join(groups, "first", "left").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("group", "first").alias("group")))
    return given.select("id", "digest").join(told, "digest", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("group", "id").alias("group"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal embeddings, with the first of each group marked to stay."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = near_vectors(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("group").alias("component_id"),
                        (F.col("id") == F.col("group")).alias("kept"))
