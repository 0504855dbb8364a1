"""Holding query vectors against every stored vector, a bounded tile at a time.

Stored vectors are dealt out into tiles once and are never copied. Queries, of which there are far
fewer, are copied to every tile and stream past it, so a task holds one tile and one piece
of the queries, however many there are of either.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vector components in a tile, and queries that meet it at a time.
TILE_COMPONENTS = 2**21
QUERIES_AT_ONCE = 256


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def finite(vector: Column) -> Column:
    """Whether a vector has components, none of them null, NaN or infinite."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False)
    )


def against_tiles(
    stored: DataFrame, queries: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str, group: str | None = None
) -> DataFrame:
    """The rows (of ``schema``) that ``work`` returns for each tile of ``stored`` and each piece of ``queries``.

    Both have the columns vec_id and vector, and maybe others. Only vectors of one length, and of one
    value of the column ``group``, meet. ``work`` gets a tile's rows in order of vec_id.
    """
    keys = ["length", *([group] if group else [])]
    stored, queries = (df.withColumn("length", F.size("vector")) for df in (stored, queries))
    share = F.ceil(F.count(F.lit(1)) * F.first("length") / TILE_COMPONENTS).cast("int")
    tiles = stored.groupBy(*keys).agg(share.alias("tiles"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    columns = [c for c in dict.fromkeys([*stored.columns, *queries.columns]) if c not in keys]
    sides = []
    for asked, df, tile in ((False, stored, own), (True, queries, each)):
        kinds = dict((stored if asked else queries).dtypes)
        sides.append(df.join(tiles, keys).select(
            *keys, tile.alias("tile"), F.lit(asked).alias("asked"),
            *[F.col(c) if c in df.columns else F.lit(None).cast(kinds[c]).alias(c) for c in columns],
        ))
    order = [*keys, "tile", "asked"]
    dealt = sides[0].unionByName(sides[1]).repartition(*keys, "tile").sortWithinPartitions(*order, "vec_id")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, whole = None, [], None
        for batch in batches:
            for run in _runs(batch, order):
                *key, asked = (run.column(name)[0].as_py() for name in order)
                if key != tile:
                    tile, parts, whole = key, [], None
                if not asked:
                    parts.append(run)
                elif parts:
                    whole = whole or pa.Table.from_batches(parts).combine_chunks()
                    for at in range(0, run.num_rows, QUERIES_AT_ONCE):
                        yield from work(whole, pa.Table.from_batches([run.slice(at, QUERIES_AT_ONCE)])).to_batches()

    return dealt.mapInArrow(meet, schema)


def _runs(batch: pa.RecordBatch, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Stretches of a sorted batch that agree in the named columns."""
    if not batch.num_rows:
        return
    new = np.zeros(batch.num_rows, bool)
    for name in names:
        column = batch.column(name).to_numpy(zero_copy_only=False)
        new[1:] |= column[1:] != column[:-1]
    edges = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row; of equal scores the first ones."""
    least = np.iinfo(scores.dtype).min if scores.dtype.kind == "i" else -np.inf
    kept = np.where(allowed, scores, least)
    columns = kept.shape[1]
    edge = np.partition(kept, columns - k, axis=1)[:, columns - k, None] if columns > k else np.full((len(kept), 1), least)
    above, level = allowed & (kept > edge), allowed & (kept == edge)
    tied = np.flatnonzero(level.sum(1) > k - above.sum(1))
    if len(tied):
        room = k - above[tied].sum(1, keepdims=True)
        level[tied] &= np.cumsum(level[tied], axis=1, dtype=np.int32) <= room
    return np.nonzero(above | level)
