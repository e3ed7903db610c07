"""Approximate nearest neighbours through a navigable small-world graph per shard.

A shard holds a bounded number of vectors. Each vector is in the lowest layer and,
by chance, in higher ones; in every layer it links to near vectors in different
directions. The layers are flat arrays of neighbour numbers, stored as one row
per shard. A search walks down the layers; the shards' results are merged.

For the largest inner product, each vector gets one more component that brings all
to the same length; then the nearest in direction has the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.vectors import distinct_vectors, usable_vectors
from pollwise.session import written_once

NEAREST = 20
SHARD_ROWS, QUERY_ROWS = 8_192, 512
#: Links of a vector in one layer: its own choice, and as many that chose it.
LINKS, CHOICES = 16, 48
#: Every how-manieth vector is in the next layer; a layer this small is scanned whole.
THINNING, ENTRY = 16, 128
#: Vectors kept in view while searching, and those followed at once.
VIEW, FOLLOWED = 128, 4


def link_layer(x: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each row of ``x`` (of equal lengths), -1 where there are fewer."""
    n, choices = len(x), min(CHOICES, len(x) - 1)
    chosen = np.full((n, 2 * LINKS), -1, np.int32)
    for at in range(0, n, 512):
        own = np.arange(at, min(n, at + 512))
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -np.inf
        top = np.argpartition(-near, choices - 1, axis=1)[:, :choices]
        value = np.take_along_axis(near, top, axis=1)
        by_value = np.argsort(-value, axis=1, kind="stable")
        top, value = np.take_along_axis(top, by_value, axis=1), np.take_along_axis(value, by_value, axis=1)
        among = np.einsum("bid,bjd->bij", x[top], x[top], optimize=True)
        kept = np.zeros(top.shape, bool)
        for c in range(choices):  # a link is taken unless one already taken is nearer to its end
            kept[:, c] = ~(kept & (among[:, c] > value[:, c, None])).any(axis=1) & (kept.sum(axis=1) < LINKS)
        row, column = np.nonzero(kept)
        chosen[own[row], kept.cumsum(axis=1)[row, column] - 1] = top[row, column]
    source, column = np.nonzero(chosen[:, :LINKS] >= 0)
    target = chosen[source, column]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    back = rank < LINKS
    chosen[target[back], LINKS + rank[back]] = source[back]
    return chosen


def build_graph(vectors: np.ndarray, seed: int = 42) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of the vectors in the graph, and the links of each layer, the lowest first.

    A layer holds the first rows of that order. The topmost layer has no links.
    """
    length = np.linalg.norm(vectors, axis=1)
    order = np.random.default_rng(seed).permutation(len(vectors))
    whole = vectors / length.max()
    whole = np.column_stack([whole, np.sqrt(np.maximum(0, 1 - (length / length.max()) ** 2))]).astype(np.float32)[order]
    layers, n = [], len(vectors)
    while n > ENTRY:
        layers.append(link_layer(whole[:n]))
        n //= THINNING
    return order, layers


def search_graph(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Numbers of the VIEW best rows of ``x`` found for each query, -1 where there are fewer."""
    n = len(x)
    for _ in layers:
        n //= THINNING
    n = n if layers else len(x)
    rows = np.arange(len(queries))[:, None]
    best = np.full((len(queries), VIEW), -1, np.int64)
    value = np.full(best.shape, -np.inf, np.float32)
    start = queries @ x[:n].T
    top = np.argsort(-start, axis=1, kind="stable")[:, :VIEW]
    best[:, : top.shape[1]], value[:, : top.shape[1]] = top, np.take_along_axis(start, top, axis=1)
    for links in reversed(layers):
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
        seen[rows, best] = True
        seen[:, -1] = True
        followed = best < 0
        while not followed.all():
            # The view is in order, so the first that are not followed yet are the best.
            next_up = np.argsort(followed, axis=1, kind="stable")[:, :FOLLOWED]
            nodes = np.where(np.take_along_axis(followed, next_up, axis=1), -1, np.take_along_axis(best, next_up, axis=1))
            np.put_along_axis(followed, next_up, True, axis=1)
            new = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            found = np.where(new >= 0, np.einsum("qd,qnd->qn", queries, x[new]), -np.inf)
            best, value = np.concatenate([best, new], axis=1), np.concatenate([value, found], axis=1)
            followed = np.concatenate([followed, new < 0], axis=1)
            order = np.argsort(-value, axis=1, kind="stable")[:, :VIEW]
            best, value, followed = (np.take_along_axis(a, order, axis=1) for a in (best, value, followed))
    return best


def nearest_vectors(rows: DataFrame, asks: Column, nearest: int = NEAREST) -> DataFrame:
    """For each row of ``rows`` (vec_id, embedding) where ``asks`` holds, the others with the largest inner product.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.
    Unusable vectors (see usable_vectors) neither ask nor are found. Equal vectors
    are one in the graph and appear with as many ids as a result can show.
    """
    usable = usable_vectors(rows)
    distinct = written_once(distinct_vectors(usable, nearest + 1), "vectors")
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    kind = rows.schema["vec_id"].dataType.simpleString()

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("first_id")
        vectors = np.array(shard["embedding"].tolist(), np.float32)
        order, layers = build_graph(vectors)
        return pd.DataFrame({
            "shard": shard["shard"].iloc[:1].to_numpy(), "vectors": [vectors[order].tobytes()],
            "ids": [[list(ids) for ids in shard["ids"].iloc[order]]], "layers": [[layer.tobytes() for layer in layers]]})

    graphs = written_once(
        distinct.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int")).groupBy("shard")
        .applyInPandas(index, f"shard int, vectors binary, ids array<array<{kind}>>, layers array<binary>"), "vector-graphs")
    queries = usable.where(asks)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query_ids = [query["vec_id"] for query in row.queries]
                wanted = np.array([query["embedding"] for query in row.queries], np.float32)
                x = np.frombuffer(row.vectors, np.float32).reshape(-1, wanted.shape[1])
                layers = [np.frombuffer(layer, np.int32).reshape(-1, 2 * LINKS) for layer in row.layers]
                found = search_graph(x, layers, wanted)
                out = []
                for query_id, query, numbers in zip(query_ids, wanted.astype(float), found, strict=True):
                    numbers = numbers[numbers >= 0]
                    scores = x[numbers].astype(float) @ query
                    ranked = sorted((-score, other) for number, score in zip(numbers, scores, strict=True) for other in row.ids[number] if other != query_id)
                    out += [(query_id, other, -score) for score, other in ranked[:nearest]]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(graphs, "shard").repartition(shards * blocks, "shard", "block").select("queries", "vectors", "ids", "layers")
        .mapInPandas(search, f"query_id {kind}, vec_id {kind}, score double").distinct()
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )
