"""Approximate nearest neighbours over learned partitions.

A bounded sample of the vectors is tied into a nearest-neighbour graph, and the graph is cut
into parts of equal size that keep neighbours together. A softmax classifier learns to tell the
part from the vector. It places every vector in its most probable part and sends a query to as
many of the most probable parts as the sample's own neighbours need. There, exact cosines
decide. Equal vectors are searched once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shabda.llm.common import stored

SAMPLE = 8_192        # vectors from which the partition is learnt, at most
PART_ROWS = 4_000     # distinct vectors in a part, about
LEAST_SAMPLED = 64    # of them sampled, at least
GRAPH_DEGREE = 10
COVERED = 0.98        # share of the sample's neighbour links that the visited parts must hold
BLOCK_ROWS = 4_096


def usable(column: str) -> F.Column:
    """True for vectors whose components are all finite and not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 1))


def neighbour_graph(sample: np.ndarray) -> np.ndarray:
    """The nearest other rows of each row, in blocks."""
    degree = min(GRAPH_DEGREE, len(sample) - 1)
    found = []
    for at in range(0, len(sample), 128):
        near = sample[at:at + 128] @ sample.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, degree - 1, axis=1)[:, :degree])
    return np.concatenate(found)


def balanced_parts(sample: np.ndarray, graph: np.ndarray, n_parts: int, rounds: int = 12) -> np.ndarray:
    """Part of each row: parts hold equally many, and neighbours share a part where they can.

    Rows start with the nearest of spread-out seeds. In each round, rows take the part that most
    of their neighbours have, those with the clearest preference first, until a part is full.
    """
    seeds = [0]
    nearest = sample @ sample[0]
    while len(seeds) < n_parts:
        seeds.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[seeds[-1]])
    wish = sample @ sample[seeds].T
    room = -(-len(sample) // n_parts)
    for _ in range(rounds):
        part = np.full(len(sample), -1)
        left = np.full(n_parts, room)
        ranked = np.argsort(-wish, axis=1, kind="stable")
        best = np.take_along_axis(wish, ranked[:, :2], axis=1)
        for row in np.argsort(-(best[:, 0] - best[:, -1]), kind="stable"):
            choice = ranked[row][left[ranked[row]] > 0][0]
            part[row] = choice
            left[choice] -= 1
        votes = np.zeros((len(sample), n_parts))
        np.add.at(votes, (np.arange(len(sample))[:, None], part[graph]), 1.0)
        wish = votes + 0.5 * (np.arange(n_parts) == part[:, None]) + 0.1 * wish / max(1.0, np.abs(wish).max())
    return part


def fit_router(sample: np.ndarray, part: np.ndarray, n_parts: int, steps: int = 150) -> np.ndarray:
    """Weights of a softmax classifier from vector (and a constant) to part."""
    x = np.hstack([sample, np.ones((len(sample), 1))])
    weights, speed = np.zeros((x.shape[1], n_parts)), np.zeros((x.shape[1], n_parts))
    target = np.eye(n_parts)[part]
    for _ in range(steps):
        score = x @ (weights + 0.9 * speed)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        slope = x.T @ (score / score.sum(axis=1, keepdims=True) - target) / len(x)
        speed = 0.9 * speed - 20.0 * slope
        weights = weights + speed
    return weights


class Router:
    def __init__(self, sample: np.ndarray, n_parts: int):
        graph = neighbour_graph(sample)
        self.n_parts = n_parts
        self.weights = fit_router(sample, balanced_parts(sample, graph, n_parts), n_parts)
        order = self.ranked(sample)
        home = order[:, 0][graph]
        rank = (order[:, None, :] == home[:, :, None]).argmax(axis=2)
        self.visits = int(np.quantile(rank, COVERED, method="higher")) + 1

    def ranked(self, units: np.ndarray) -> np.ndarray:
        """Parts of each row, most probable first."""
        return np.argsort(-(units @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", part_rows: int = PART_ROWS) -> DataFrame:
    """The ``k`` rows of greatest cosine for every row for which ``is_query`` holds.

    Columns: ``query_id``, ``rank`` from 1, id, ``score``, the cosine in double precision. The
    query's own id is left out; equal scores go to the smaller id; with fewer candidates all are
    returned. Vectors that are missing, all zero, or hold missing or non-finite components take no
    part. Repeated ids with equal vectors count once. An empty table gives an empty result. All
    usable vectors must have the same length. ``part_rows`` is about how many distinct vectors a
    part gets; there are always two parts at least.
    """
    rows = vectors.filter(usable(vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks")).distinct()
    rows = stored(rows, "vectors")
    # A query needs at most k + 1 ids of equal vectors, itself included.
    first = Window.partitionBy("v").orderBy("id")
    groups = (rows.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
              .groupBy("v").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")))
    groups = stored(groups, "vector-groups")
    asking = rows.filter("asks").select("id", "v").join(groups.select("v", "node"), "v").select("id", "node", "v")
    asking = stored(asking, "query-vectors")
    schema = f"query_id long, rank int, `{id_col}` long, score double"
    total = groups.count()
    if total == 0:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = groups.orderBy(F.xxhash64("node"), "node").select("v").limit(SAMPLE).toArrow()
    sample = _unit(_matrix(sample["v"].combine_chunks()))
    n_parts = min(total, max(2, min(round(total / part_rows), len(sample) // LEAST_SAMPLED)))
    router = Router(sample, n_parts) if n_parts > 1 else None  # a single vector has no neighbour to learn from

    def place(visits: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                parts = router.ranked(_unit(_matrix(batch.column(1))))[:, :visits] if router else \
                    np.zeros((batch.num_rows, 1), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(parts.astype(np.int32)), pa.list_(pa.int32()))],
                    names=[*batch.schema.names, "parts"])
        return run

    placed = stored(groups.select("node", "v", "ids").mapInArrow(
        place(1), "node long, v array<double>, ids array<long>, parts array<int>")
        .select("node", "v", "ids", F.col("parts")[0].alias("part")), "placed-vectors")
    # Large parts are searched in blocks, so that no task holds a whole part.
    blocks = {r.part: -(-r["count"] // BLOCK_ROWS) for r in placed.groupBy("part").count().collect()}
    n_blocks = F.element_at(F.array(*[F.lit(blocks.get(p, 0)) for p in range(n_parts)]), F.col("part") + 1)
    held = placed.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks).cast("int"))
    asked = (asking.groupBy("node").agg(F.first("v").alias("v"))
             .mapInArrow(place(router.visits if router else 1), "node long, v array<double>, parts array<int>")
             .select("node", "v", F.explode("parts").alias("part"))
             .withColumn("n", n_blocks).filter("n > 0")
             .select("node", "v", "part", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block")))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and block.num_rows:
            held_rows, nodes = _unit(_matrix(block["v"].combine_chunks())), block["node"].to_numpy()
            ids, asks = block["ids"].combine_chunks(), queries["node"].to_numpy()
            for at in range(0, queries.num_rows, 1024):
                near = _unit(_matrix(queries["v"].slice(at, 1024).combine_chunks())) @ held_rows.T
                top = min(k + 1, len(nodes))
                # The last score that counts, and every candidate that ties with it.
                floor = -np.partition(-near, top - 1, axis=1)[:, top - 1]
                for q, row in enumerate(near):
                    some = np.flatnonzero(row >= floor[q])
                    some = some[np.lexsort((nodes[some], -row[some]))][:top]
                    out.append((np.full(len(some), asks[at + q]), some, row[some]))
        if not out:
            return pa.table({"node": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())),
                             "score": pa.array([], pa.float64())})
        node, some, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"node": node, "ids": ids.take(pa.array(some)), "score": score})

    found = (asked.groupBy("part", "block").cogroup(held.groupBy("part", "block"))
             .applyInArrow(search, "node long, ids array<long>, score double"))
    best = Window.partitionBy("node").orderBy(F.desc("score"), F.col("ids")[0])
    found = (found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
             .groupBy("node").agg(F.collect_list(F.struct("score", "ids")).alias("near")))
    near = F.flatten(F.transform("near", lambda g: F.transform(
        g["ids"], lambda i: F.struct((-g["score"]).alias("far"), i.alias("id")))))
    return (asking.select(F.col("id").alias("query_id"), "node").join(stored(found, "near-vectors"), "node")
            .select("query_id", F.posexplode(F.slice(F.sort_array(F.filter(near, lambda x: x["id"] != F.col("query_id"))), 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col),
                    (-F.col("col.far")).alias("score")))
