"""The search for near vectors notices when its beam is too narrow."""

import numpy as np
import pyarrow as pa

from worksite.llm import vector_index
from worksite.llm.near_vectors import _search, _search_shard
from worksite.llm.vector_index import SmallWorld


def test_rare_links_widen_the_beam(monkeypatch):
    vectors = np.random.default_rng(5).standard_normal((400, 32))
    vectors[2] = vectors[1] + 0.1 * vectors[3]  # the only link, outside the audited queries
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def within(self, queries, least, beam):  # a narrow beam finds nothing but equal vectors
        return np.nonzero(queries @ self.exact.T >= (least if beam >= 64 else 1 - 1e-9))
    monkeypatch.setattr(SmallWorld, "within", within)
    ids = np.arange(400)
    row = {"ids": ids.tobytes(), "data": vectors.tobytes(), "shard_ids": ids.tobytes(),
           "shard_copies": np.ones(400, np.int64).tobytes(), "world": SmallWorld(vectors).dump()}
    found = pa.Table.from_batches(_search([pa.RecordBatch.from_pylist([row])], 0.9)).to_pylist()
    assert {r["a"]: r["links"] for r in found if r["links"]} == {1: 1, 2: 1}


def test_crowds_are_searched_piece_by_piece(monkeypatch):
    draw = np.random.default_rng(6)
    crowd = draw.standard_normal(16) + 0.1 * draw.standard_normal((300, 16))
    vectors = np.r_[crowd, draw.standard_normal((100, 16))]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(400)
    blocks = pa.table({"ids": [ids[:150].tobytes(), ids[150:].tobytes()],
                       "data": [vectors[:150].tobytes(), vectors[150:].tobytes()]})
    shard = pa.table({"shard_ids": [ids.tobytes()], "shard_copies": [np.ones(400, np.int64).tobytes()],
                      "world": [SmallWorld(vectors).dump()]})
    monkeypatch.setattr(vector_index, "COMPARED", 50)
    found = _search_shard(blocks, shard, 0.9).to_pylist()
    links = vectors @ vectors.T >= 0.9
    assert {r["a"]: r["links"] for r in found if r["links"]} == {i: n - 1 for i, n in enumerate(links.sum(axis=1)) if n > 1}
    assert len(found) < 1200  # not a row for each of the crowd's links
    assert len(_search_shard(blocks, shard.slice(0, 0), 0.9)) == 0
