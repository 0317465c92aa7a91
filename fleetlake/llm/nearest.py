"""Approximate nearest neighbours: a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard holds a hierarchical
navigable small-world graph as flat arrays of neighbours. Nodes are in random
order and every layer consists of the first nodes of the one below, so a layer
needs no list of its members. A node is linked to the nearest of the nodes before
it, as if inserted in that order. Every query searches every shard, and the
results of the shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm import words
from fleetlake.session import Workspace

SHARD_ROWS = 4096
QUERY_ROWS = 512
LINKS = 24
CANDIDATES = 48
LAYER_RATIO = 16
BEAM = 96

_NONE = -1


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def _spread(vectors: np.ndarray, near: np.ndarray, gap: np.ndarray, most: int) -> np.ndarray:
    """Of each node's candidates, nearest first, keep those closer to the node than
    to any kept before, so that links lead in different directions."""
    size, width = near.shape
    kept = np.full((size, most), _NONE, np.int32)
    count = np.zeros(size, np.int64)
    for k in range(width):
        candidate = near[:, k]
        ok = (candidate != _NONE) & (count < most)
        if not ok.any():
            continue
        rows = np.flatnonzero(ok)
        own = vectors[candidate[rows]]
        others = kept[rows]
        apart = ((vectors[others] - own[:, None]) ** 2).sum(2)
        good = ((apart > gap[rows, k][:, None]) | (others == _NONE)).all(1)
        rows = rows[good]
        kept[rows, count[rows]] = candidate[rows]
        count[rows] += 1
    return kept


def _layer(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of every node, padded with -1."""
    size = len(vectors)
    width = min(CANDIDATES, size)
    near, gap = np.full((size, width), _NONE, np.int32), np.full((size, width), np.inf, np.float32)
    for first in range(0, size, 1024):
        block = _distances(vectors[first : first + 1024], vectors)
        block[np.arange(size)[None] >= np.arange(first, first + len(block))[:, None]] = np.inf
        order = np.argpartition(block, width - 1, axis=1)[:, :width]
        order = np.take_along_axis(order, np.take_along_axis(block, order, 1).argsort(1), 1)
        own = np.take_along_axis(block, order, 1)
        near[first : first + 1024], gap[first : first + 1024] = np.where(np.isfinite(own), order, _NONE), own
    back = _spread(vectors, near, gap, LINKS // 2)
    node, place = np.nonzero(back != _NONE)
    source, target = np.concatenate([node, back[node, place]]), np.concatenate([back[node, place], node])
    length = ((vectors[source] - vectors[target]) ** 2).sum(1)
    order = np.lexsort([length, source])
    source, target, length = source[order], target[order], length[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    width = int(rank.max(initial=0)) + 1
    near, gap = np.full((size, width), _NONE, np.int32), np.full((size, width), np.inf, np.float32)
    near[source, rank], gap[source, rank] = target, length
    links = _spread(vectors, near, gap, LINKS)
    # The way back to the nearest earlier node stays, so that no part is cut off.
    lost = (back[:, 0] != _NONE) & ~(links == back[:, :1]).any(1)
    links[lost, -1] = back[lost, 0]
    return links


def _layer_sizes(size: int) -> list[int]:
    sizes = [size]
    while sizes[-1] > LINKS:
        sizes.append(-(-sizes[-1] // LAYER_RATIO))
    return sizes


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """The neighbour arrays of all layers, the lowest first, one below the other."""
    return np.concatenate([_layer(vectors[:n]) for n in _layer_sizes(len(vectors))])


def search_graph(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes found for each query, nearest first, and squared distances."""
    sizes = _layer_sizes(len(vectors))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    every = np.arange(len(queries))
    ids = np.zeros((len(queries), 1), np.int64)
    gaps = ((vectors[0] - queries) ** 2).sum(1)[:, None]
    for level in range(len(sizes) - 1, -1, -1):
        layer = links[starts[level] : starts[level + 1]]
        width = min(beam if level == 0 else LINKS // 2, sizes[level])
        seen = np.zeros((len(queries), sizes[level] + 1), bool)
        seen[:, -1] = True
        seen[every[:, None], ids] = True
        done = np.zeros(ids.shape, bool)
        while True:
            waiting = np.where(done, np.inf, gaps)
            next_one = waiting.argmin(1)
            active = np.flatnonzero(np.isfinite(waiting[every, next_one]))
            if not len(active):
                break
            done[active, next_one[active]] = True
            around = layer[ids[active, next_one[active]]].astype(np.int64)
            new = ~seen[active[:, None], around]
            seen[active[:, None], around] = True
            length = ((vectors[around] - queries[active][:, None]) ** 2).sum(2)
            more_ids, more_gaps = np.zeros((len(queries), around.shape[1]), np.int64), np.full((len(queries), around.shape[1]), np.inf)
            more_ids[active], more_gaps[active] = around, np.where(new, length, np.inf)
            ids, gaps = np.concatenate([ids, more_ids], 1), np.concatenate([gaps, more_gaps], 1)
            done = np.concatenate([done, np.isinf(more_gaps)], 1)
            order = gaps.argsort(1, kind="stable")[:, :width]
            ids, gaps, done = (np.take_along_axis(x, order, 1) for x in (ids, gaps, done))
    return ids, gaps


def _index_shard(k: int):
    """One row per shard: its graph over distinct vectors, and for each of them the
    ``k`` smallest ids that have it; no further copy can be among ``k`` neighbours."""

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float32)
        _, first, which = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(), return_index=True, return_inverse=True)
        order = words.mix(first.astype(np.uint64)).argsort()
        node = np.empty(len(order), np.int64)
        node[order] = np.arange(len(order))
        frame = pd.DataFrame({"node": node[which], "vec_id": rows["vec_id"].to_numpy()})
        frame = frame[frame.groupby("node").cumcount() < k].sort_values(["node", "vec_id"])
        vectors = np.ascontiguousarray(vectors[first[order]])
        bounds = np.searchsorted(frame["node"].to_numpy(), np.arange(len(order) + 1))
        parts = (vectors, build_graph(vectors), bounds.astype(np.int32), frame["vec_id"].to_numpy(np.int64))
        return pd.DataFrame([[*key, *(p.tobytes() for p in parts)]])

    return index


def _search_shards(k: int, beam: int):
    """Search each shard's graph for the blocks of queries that follow it. Blocks whose
    vectors are of a length that the shard does not have follow none."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = None
        for frame in frames:
            for row in frame.itertuples(index=False):
                if row.links is not None:
                    shard = row.dims, row.shard
                    vectors = np.frombuffer(row.vectors, np.float32).reshape(-1, row.dims)
                    links = np.frombuffer(row.links, np.int32).reshape(-1, LINKS)
                    bounds, ids = np.frombuffer(row.bounds, np.int32), np.frombuffer(row.ids, np.int64)
                    continue
                if (row.dims, row.shard) != shard:
                    continue
                asked = np.asarray(row.asked, np.int64)
                queries = np.asarray(row.values, np.float32).reshape(-1, row.dims)
                nodes, gaps = search_graph(vectors, links, queries, beam)
                nodes, gaps = nodes[:, : k + 1], gaps[:, : k + 1]
                found, place = np.nonzero(np.isfinite(gaps))
                node = nodes[found, place]
                times = np.diff(bounds)[node]
                vec_id = ids[np.arange(times.sum()) + np.repeat(bounds[node] - (np.cumsum(times) - times), times)]
                exact = np.sqrt(((vectors[node].astype(np.float64) - queries[found].astype(np.float64)) ** 2).sum(1))
                out = pd.DataFrame({"query_id": np.repeat(asked[found], times), "vec_id": vec_id, "score": np.repeat(exact, times)})
                out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"])
                yield out[out.groupby("query_id").cumcount() < k]

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by
    Euclidean distance in double precision.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first, ties to the smaller vec_id. A query never finds its own id. With at most
    ``k`` candidates all are returned. Vectors that are null, empty, zero or hold a
    null or non-finite number take no part, nor do rows without an id; vectors of
    different length are never compared. Repeated rows count once.
    """
    work = Workspace(vectors.sparkSession, "nearest")
    vector = F.col("embedding").cast("array<float>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id IS NOT NULL AND size(vector) > 0")
        df = df.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("dims", F.size("vector"))
        return df.dropDuplicates(["vec_id", "vector"])

    rows = work.store(usable(vectors), "rows")
    asked = work.store(usable(queries), "queries")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    parts = "dims int, shard int, vectors binary, links binary, bounds binary, ids binary"
    graphs = work.store(dealt.groupBy("dims", "shard").applyInPandas(_index_shard(k + 1), parts), "graphs")
    work.drop("rows")
    # Queries travel in blocks, each to every shard, whose graph is sent once.
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = asked.groupBy("dims", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    asked = asked.select("dims", "block", F.col("queries.vec_id").alias("asked"), F.flatten("queries.vector").alias("values"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    met = graphs.withColumn("block", F.lit(-1).cast("long")).unionByName(asked, allowMissingColumns=True)
    met = met.repartition(shards, "dims", "shard").sortWithinPartitions("dims", "shard", "block")
    found = met.mapInPandas(_search_shards(k, beam), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
