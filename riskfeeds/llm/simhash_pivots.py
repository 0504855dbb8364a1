"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

The Hamming distances of a fingerprint to a set of reference fingerprints (pivots) are its
coordinates. By the triangle inequality two fingerprints within ``bits`` of each other differ
by no more than ``bits`` in any coordinate, so one larger difference rules a pair out without
comparing the fingerprints.

Which pairs to hold against each other comes from the same inequality on parts of a
fingerprint: of ``bits`` + 2 disjoint parts, any two linked fingerprints agree in two at least.
Fingerprints that share two parts meet in a group.
"""

import os
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written
from riskfeeds.operators.graph import connected_components

#: Pivots, the first of which are held against all pairs before the rest.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 24, dtype=np.uint64)
FIRST_PIVOTS = 6
#: Fingerprints of a group that one task compares with each other; larger groups are dealt out in blocks.
BLOCK = 4096
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words: int = 4) -> int:
    """64-bit SimHash over shingles of ``words`` words, as a signed integer.

    A-Z count as lower case; words are what ASCII white space separates. A text with fewer
    words is one shingle, and one without words has fingerprint zero. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes (seed 42), repeats included.
    """
    import xxhash

    own = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not own:
        return 0
    joined, digest = b" ".join(own), xxhash.xxh64_intdigest
    if len(own) <= words:
        hashes = np.array([digest(joined, 42)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)) + 1) - 1
        starts = np.concatenate([[0], ends[:-words] + 1])
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[words - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _parts(bits: int) -> list[int]:
    """Masks of ``bits`` + 2 disjoint parts that cover all 64 bits."""
    edges = np.linspace(0, 64, bits + 3).round().astype(int)
    return [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges[:-1], edges[1:])]


def links_within(group: np.ndarray, prints: np.ndarray, side: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Rows (sorted by group) that differ in ``bits`` bits or fewer, as few pairs as connect
    them: a pair of rows already connected is passed over. Where ``side`` isn't 0, only rows
    of different sides are compared."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    root = np.arange(len(prints))
    pairs = []

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return int(k)

    left, away = np.arange(len(prints)), 0
    while len(left):
        away += 1
        left = left[left + away < len(prints)]
        left = left[group[left] == group[left + away]]
        a = left[(side[left] == 0) | (side[left] != side[left + away])]
        a = a[root[a] != root[a + away]]
        for own in (slice(None, FIRST_PIVOTS), slice(FIRST_PIVOTS, None)):
            a = a[np.abs(table[a, own] - table[a + away, own]).max(1, initial=0) <= bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + away]) <= bits]
        for k in a.tolist():
            one, other = top(k), top(k + away)
            if one != other:
                root[max(one, other)] = min(one, other)
                pairs.append((k, k + away))
        if len(a):
            while (root != root[root]).any():
                root = root[root]
    return pairs


def linked_fingerprints(classes: DataFrame, bits: int, block: int = BLOCK) -> DataFrame:
    """Edges (src, dst) between the ids of ``classes`` (id, fingerprint: each once) that connect
    all fingerprints within ``bits`` bits of each other."""
    keys = F.array(*[
        F.struct(F.lit(k).alias("k"), F.col("fingerprint").bitwiseAND(F.lit((a | b) - (2**64 if (a | b) >> 63 else 0))).alias("bits"))
        for k, (a, b) in enumerate(combinations(_parts(bits), 2))
    ])
    keyed = classes.select("id", "fingerprint", F.explode(keys).alias("key"))
    # Large groups are cut into blocks, and every two blocks of a group meet in a group of their own.
    large = keyed.groupBy("key").count().filter(F.col("count") > block)
    large = large.select("key", F.ceil(F.col("count") / (block // 2)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least(b, own).alias("a"), F.greatest(b, own).alias("b")))
    alone = F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))
    dealt = keyed.join(large, "key", "left").select(
        "id", "fingerprint", "key", F.when(F.col("blocks").isNull(), F.lit(0)).otherwise(own + 1).alias("own"),
        F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(others)).alias("pair"),
    )
    dealt = dealt.select(
        F.xxhash64("key", "pair").alias("group"), "id", "fingerprint",
        F.when(F.col("pair.a") == F.col("pair.b"), 0).otherwise(F.col("own")).alias("side"),
    )

    def compare(batches):
        kept = None
        for batch in _and_last(batches):
            rows = [kept] if kept is not None else []
            table = pa.Table.from_batches(rows + ([batch] if batch is not None else []))
            if not table.num_rows:
                continue
            group = table["group"].to_numpy()
            # The last group may go on in the next batch.
            end = table.num_rows if batch is None else int(np.searchsorted(group, group[-1]))
            kept = table.slice(end).combine_chunks().to_batches()[0] if end < table.num_rows else None
            ids, prints = table["id"].to_numpy()[:end], table["fingerprint"].to_numpy()[:end].view(np.uint64)
            pairs = links_within(group[:end], prints, table["side"].to_numpy()[:end], bits)
            if pairs:
                a, b = ids[np.array(pairs)].T
                yield pa.RecordBatch.from_pydict({"src": np.minimum(a, b), "dst": np.maximum(a, b)})

    return dealt.repartition("group").sortWithinPartitions("group", "fingerprint").mapInArrow(compare, "src bigint, dst bigint").distinct()


def _and_last(batches):
    yield from batches
    yield None


def _simhash(words: int):
    @F.pandas_udf("bigint")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(one, words) for one in text], dtype="int64")

    return simhash("text")


def _components(prints: DataFrame, folder: str, bits: int) -> DataFrame:
    """(fingerprint, component_id) of every fingerprint in ``prints`` (id, fingerprint): the smallest id
    that links lead to."""
    classes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), os.path.join(folder, "classes"))
    known = classes.filter(F.col("id").isNotNull())
    edges = written(linked_fingerprints(known, bits), os.path.join(folder, "links"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nodes = both.select(F.col("src").alias("node")).distinct()
    found = connected_components(nodes, both).select(F.col("node").alias("id"), "component_id")
    return classes.join(found, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))


def duplicate_groups(docs: DataFrame, folder: str, words: int = 4, bits: int = 4) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, fingerprint (signed), and
    component_id, the smallest doc_id that links of ``bits`` bits or fewer lead to.

    Texts with one fingerprint are one class from the start, so only different fingerprints
    are compared. Null texts count as empty: their fingerprint is zero, linked like any other.
    Rows without doc_id keep a null component unless a row with an id is linked to them.
    ``folder`` is a new folder for tables of fingerprints.
    """
    prints = written(docs.select("doc_id", _simhash(words).alias("fingerprint")), os.path.join(folder, "fingerprints"))
    named = _components(prints.select(F.col("doc_id").alias("id"), "fingerprint"), folder, bits)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, folder: str, words: int = 4, bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest doc_id, or one without doc_id where
    the group has no other. Of repeated rows with that id one stays. ``folder`` is a new folder; the
    rows are written there with a number each, which tells repeats apart."""
    numbered = docs.select(
        F.struct("*").alias("doc"), _simhash(words).alias("fingerprint"), F.xxhash64("text").alias("hash"),
        F.monotonically_increasing_id().alias("id"),
    )
    rows = written(numbered, os.path.join(folder, "rows"))
    named = _components(rows.select("id", "fingerprint"), folder, bits)
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "hash", "id")
    placed = rows.select("id", "fingerprint", order.alias("order")).join(named, "fingerprint")
    first = placed.groupBy("component_id").agg(F.min("order").getField("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    dropped = placed.join(first, "component_id").filter(F.col("id") != F.col("first")).select("id")
    return rows.join(dropped, "id", "left_anti").select("doc.*")
