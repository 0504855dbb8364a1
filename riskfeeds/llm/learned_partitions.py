"""Nearest neighbours through learned partitions of the vector space.

On a bounded sample, the graph that joins each vector to its nearest neighbours is cut into parts of
equal size with few edges between them, and a classifier learns to tell a vector's part (Dong et al.,
2020). All vectors are then filed under their most probable part. A query looks into its most
probable parts only, and ranks what it finds there by exact cosine.
"""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written

#: Most vectors that the partitions are learned on, and the neighbours that join them.
SAMPLE, NEIGHBOURS = 8000, 10
#: Fewest and most parts, and the vectors that each should hold between these.
PARTS, MOST_PARTS, HELD = 16, 80, 20_000
#: Share of true neighbours that the parts looked into must hold in the sample.
RECALL = 0.95
#: Vectors of a part that one task ranks at a time, and queries.
BLOCK, QUERIES = 20_000, 2000


def nearest(x: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``x`` nearest to each row of ``x[queries]`` by cosine, nearest first, without itself, in blocks."""
    found = []
    for at in range(0, len(queries), 250):
        own = queries[at : at + 250]
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -np.inf
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        found.append(np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1), 1))
    return np.concatenate(found)


def balanced(score: np.ndarray, most: int) -> np.ndarray:
    """A part for each row, best scores first, with at most ``most`` rows in a part."""
    part, room = np.full(len(score), -1), np.full(score.shape[1], most)
    wanted = np.argsort(-score, axis=1, kind="stable")
    gain = score.max(1) - np.median(score, axis=1)
    for row in np.argsort(-gain, kind="stable").tolist():
        for own in wanted[row].tolist():
            if room[own]:
                part[row], room[own] = own, room[own] - 1
                break
    return part


def cut_graph(x: np.ndarray, links: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Equal parts of the neighbour graph: vectors start with the nearest of some vectors, then move,
    within the size limit, to where most of their neighbours are."""
    rng = np.random.default_rng(5)
    most = -(-len(x) * 21 // (parts * 20))
    part = balanced(x @ x[rng.choice(len(x), parts, replace=False)].T, most)
    rows = np.repeat(np.arange(len(x)), links.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (rows, part[links.ravel()]), 1.0)
        np.add.at(votes, (links.ravel(), part[rows]), 1.0)
        votes[np.arange(len(x)), part] += 0.5
        part = balanced(votes, most)
    return part


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier of parts, and how many parts a query looks into."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def ranked(self, x: np.ndarray) -> np.ndarray:
        return np.argsort(-(x @ self.weights + self.bias), axis=1, kind="stable")


def learn(x: np.ndarray, parts: int = PARTS, recall: float = RECALL, steps: int = 400) -> Router:
    """A router from unit vectors. Few vectors make one part, which all queries look into."""
    parts = min(parts, len(x) // 100)
    if parts < 2:
        return Router(np.zeros((x.shape[1], 1)), np.zeros(1), 1)
    links = nearest(x, np.arange(len(x)), NEIGHBOURS)
    target = np.eye(parts)[cut_graph(x, links, parts)]
    w, b = np.zeros((x.shape[1], parts)), np.zeros(parts)
    for step in range(steps):
        z = x @ w + b
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        error = (target - p) / len(x)
        rate = 60.0 * (1 - step / steps)
        w, b = w + rate * (x.T @ error), b + rate * error.sum(0) * 0.1
    router = Router(w, b, parts)
    order = router.ranked(x)
    place = np.argsort(order, axis=1)
    needed = np.sort(place[np.arange(len(x))[:, None], order[links[:, :5], 0]].ravel())
    return Router(w, b, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding in double precision) without null, empty and zero vectors, those with null or
    non-finite components, and those of another than the most frequent length."""
    x = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(F.col("vec_id").isNotNull())
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    x = x.filter(finite & F.exists("embedding", lambda v: v != 0))
    sizes = x.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return x.filter(F.size("embedding") == (sizes[0].n if sizes else 0))


def _matrix(column) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def search(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 5, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) found for each of ``queries`` (the same columns),
    never the query's own id: query_id, rank from 1, vec_id, and score, the cosine in double precision.
    Ties go to the smaller vec_id.

    Partitions are learned on at most ``sample`` vectors, chosen by a hash of their ids; every vector is
    searched. Repeated rows count once. Unusable vectors (see ``usable``) take no part. A query looks
    into further parts as long as those it has hold too few vectors. ``folder`` is a new folder for
    the partitioned vectors.
    """
    every = usable(vectors).dropDuplicates(["vec_id"])
    learned = every.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()["embedding"]
    parts = min(MOST_PARTS, max(PARTS, vectors.count() // HELD))
    router = learn(_unit(_matrix(learned)), parts) if len(learned) else None
    if router is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def file(batches):
        for batch in batches:
            x = _unit(_matrix(batch.column("embedding"))) if batch.num_rows else np.zeros((0, router.weights.shape[0]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(router.ranked(x)[:, 0].astype(np.int32))], ["vec_id", "embedding", "part"])

    filed = written(every.mapInArrow(file, "vec_id bigint, embedding array<double>, part int"), os.path.join(folder, "parts"))
    held = np.zeros(len(router.bias), np.int64)
    for row in filed.groupBy("part").count().collect():  # a row for each part
        held[row.part] = row["count"]

    def route(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            order = router.ranked(_unit(_matrix(batch.column("embedding"))))
            enough = (np.cumsum(held[order], axis=1) <= k).sum(1) + 1
            probes = np.minimum(np.maximum(enough, router.probes), len(held))
            rows = np.repeat(np.arange(len(order)), probes)
            parts = np.concatenate([own[:n] for own, n in zip(order, probes)])
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in batch.columns), pa.array(parts.astype(np.int32))], ["vec_id", "embedding", "part"])

    queries = usable(queries).filter(F.size("embedding") == router.weights.shape[0])
    asked = queries.dropDuplicates(["vec_id"]).mapInArrow(route, "vec_id bigint, embedding array<double>, part int")
    # Parts are dealt out in blocks of vectors and of queries; every two blocks of a part meet once.
    blocks = -(-int(held.max()) // BLOCK)
    query_blocks = -(-int(held.sum()) // (QUERIES * 50))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every_one = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = filed.withColumn("block", block(blocks)).withColumn("ask", every_one(query_blocks))
    asked = asked.withColumn("ask", block(query_blocks)).withColumn("block", every_one(blocks))

    def rank(stored: pa.Table, asked: pa.Table) -> pa.Table:
        best = {"query_id": [], "vec_id": [], "score": []}
        if stored.num_rows and asked.num_rows:
            x, ids = _unit(_matrix(stored["embedding"])), stored["vec_id"].to_numpy()
            order = np.argsort(ids)
            x, ids = x[order], ids[order]
            q, own = _unit(_matrix(asked["embedding"])), asked["vec_id"].to_numpy()
            for at in range(0, len(q), 200):
                near = q[at : at + 200] @ x.T
                near[own[at : at + 200, None] == ids] = -np.inf
                # The least of the best few lets ties in; rounding of the product is far below the margin.
                least = np.partition(near, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)] - 1e-12
                for row, close in enumerate((near >= least[:, None]) & (near > -np.inf)):
                    columns = np.flatnonzero(close)
                    score = (x[columns] * q[at + row]).sum(1)
                    first = np.argsort(-score, kind="stable")[:k]  # columns ascend by id
                    best["query_id"] += [own[at + row]] * len(first)
                    best["vec_id"] += ids[columns[first]].tolist()
                    best["score"] += score[first].tolist()
        return pa.table({"query_id": pa.array(best["query_id"], pa.int64()), "vec_id": pa.array(best["vec_id"], pa.int64()), "score": pa.array(best["score"], pa.float64())})

    keys = ["part", "block", "ask"]
    found = stored.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(rank, "query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place.cast("int")).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
