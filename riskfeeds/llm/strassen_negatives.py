"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of whole numbers, so they are exact and ties are real. A block of anchors
times a tile of candidates is one matrix product, computed by Strassen's recursion. Each tile
leaves a short list of its best rows, and short lists of all tiles merge into the final ones: first
an anchor's positives, then, for each positive, the negatives within its window of scores.
"""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written
from riskfeeds.llm.vector_tiles import against_tiles, best, finite, matrix

#: Vectors are multiplied by this and rounded down.
SCALE = 256
#: Matrices with a shorter side are multiplied directly.
SHORTEST = 16
#: Largest sum of squares of a row: a hundred times a score then fits into 64 bits.
LONGEST = 2.0**56


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of whole numbers. Where no sum can leave the exact range of double precision, that is used, as it is faster."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, from seven products of their quarters. Odd sides get a row or
    column of zeros. Sums are exact as long as the product's entries fit into 64 bits."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) < 2 * SHORTEST:
        return multiply(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    m, n = a11.shape[0], b11.shape[1]
    out = np.zeros((2 * m, 2 * n), np.int64)
    top, bottom = out[:m], out[m:]
    product = strassen(a11 + a22, b11 + b22)
    top[:, :n] += product
    bottom[:, n:] += product
    product = strassen(a21 + a22, b11)
    bottom[:, :n] += product
    bottom[:, n:] -= product
    product = strassen(a11, b12 - b22)
    top[:, n:] += product
    bottom[:, n:] += product
    product = strassen(a22, b21 - b11)
    top[:, :n] += product
    bottom[:, :n] += product
    product = strassen(a11 + a12, b22)
    top[:, :n] -= product
    top[:, n:] += product
    bottom[:, n:] += strassen(a21 - a11, b11 + b12)
    top[:, :n] += strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with whole components. Rows with a null id, label or vector, without components
    or with null or non-finite ones are left out, and so are vectors too long for exact scores. Of rows
    with one id the smallest counts."""
    x = F.col("embedding").cast("array<double>")
    whole = F.transform(x, lambda v: F.floor(v * SCALE))
    length = F.aggregate(x, F.lit(0.0), lambda total, v: total + F.pow(v * SCALE, F.lit(2)))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(x) & (length < LONGEST))
    rows = usable.select("vec_id", F.struct("label", whole.alias("vector")).alias("own"))
    return rows.groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", "own.*")


def _positives(k: int, tile: pa.Table, asked: pa.Table) -> pa.Table:
    scores = strassen(matrix(asked["vector"]), matrix(tile["vector"]).T)
    ids, anchors = tile["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    allowed = (asked["label"].to_numpy()[:, None] == tile["label"].to_numpy()) & (anchors[:, None] != ids)
    row, column = best(scores, allowed, k)
    return pa.table({"anchor_id": anchors[row], "positive_id": ids[column], "positive_score": scores[row, column]})


def _negatives(k: int, window: tuple[int, int], tile: pa.Table, asked: pa.Table) -> pa.Table:
    scores = strassen(matrix(asked["vector"]), matrix(tile["vector"]).T)
    ids, anchors = tile["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
    other = asked["label"].to_numpy()[:, None] != tile["label"].to_numpy()
    counts = asked["positives"].combine_chunks().value_lengths().to_numpy()
    flat = asked["positives"].combine_chunks().flatten()
    positive, level = flat.field("positive_id").to_numpy(), flat.field("positive_score").to_numpy()
    first, found = np.cumsum(counts) - counts, []
    for place in range(int(counts.max(initial=0))):
        rows = np.flatnonzero(counts > place)
        own = first[rows] + place
        low, high = (level[own, None] * share for share in window)
        near = scores[rows] * 100
        row, column = best(scores[rows], other[rows] & (low <= near) & (near <= high), k)
        found.append((anchors[rows[row]], positive[own[row]], ids[column], level[own[row]], scores[rows[row], column]))
    names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _merged(short_lists: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), name))
    return short_lists.withColumn("rank", place.cast("int")).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: DataFrame, folder: str, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are the ``positives`` best other rows of ``vectors`` (vec_id, embedding, label) with its
    label. For each of them come the ``negatives`` best rows with another label whose score is between
    the two percentages, in ``window``, of the positive's. Ties go to the smaller vec_id. ``anchors`` has the same
    columns. Rows that ``whole_vectors`` leaves out take no part; vectors of different lengths don't
    meet; an anchor without positives, or a positive without negatives, has no rows. ``folder`` is
    a new folder for tables of vectors.
    """
    stored = written(whole_vectors(vectors), os.path.join(folder, "vectors"))
    asked = written(whole_vectors(anchors), os.path.join(folder, "anchors"))
    kinds = "anchor_id bigint, positive_id bigint, positive_score bigint"
    found = _merged(against_tiles(stored, asked, partial(_positives, positives), kinds), ["anchor_id"], "positive_score", "positive_id", positives)
    lists = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = written(asked.join(lists, "vec_id"), os.path.join(folder, "positives"))
    kinds = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    short = against_tiles(stored, asked, partial(_negatives, negatives, window), kinds)
    merged = _merged(short, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return merged.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
