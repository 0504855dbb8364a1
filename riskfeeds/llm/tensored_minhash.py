"""Near-duplicate documents by MinHash, with table keys made from pairs of short hash collections.

A collection is a few minhashes of a document; documents agree in one with the probability of their
similarity to the power of its size. Every two collections form the key of a table, so a few dozen
collections serve hundreds of tables, and minhashes grow with the square root of the tables.
Documents that agree in two collections meet in a table.

Those that meet aren't held against each other in pairs, as a table's entry may hold a large part
of the corpus. Each proposes itself to one other document, first to that which has most in common with
the rest, as copies are most like their original. Proposals are confirmed on the full sets of
shingles. Confirmed links join groups, and rounds follow, each with other partners, as long as
they find links. Only documents that still meet strangers are then compared one by one.

What keeps those few is a bound: shingles that no other document holds can't be shared, so they
limit how similar a pair can be. Edited copies that aren't near enough to each other have many.
"""

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written
from riskfeeds.operators.graph import connected_components

#: Collections of a document and minhashes in each. Of pairs with similarity 0.8, all but one in 15,000 meet.
COLLECTIONS, MINHASHES = 24, 4
#: One-bit minhashes of a document, and the share in which a pair must agree to be confirmed in the last
#: comparison. At a similarity of 0.8 one pair in 15,000 falls below it; at 0.67 one in 100 is above.
BITS, AGREEING = 1024, 0.863
#: Rounds of proposals end when no more than this share of them is confirmed.
FEW = 0.25
#: Documents of one table entry that one task compares with each other; more are dealt out in blocks.
BLOCK = 2048
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

_random = np.random.default_rng(13)
#: Odd 32-bit numbers, one for each minhash. Processors multiply and compare several such numbers at once.
FACTORS, BIT_FACTORS = (_random.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1) for n in (COLLECTIONS * MINHASHES, BITS))
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Sets of hashed shingles. Hashes of words are kept between texts."""

    def __init__(self, words: int, most: int = 500_000):
        import xxhash

        self.words, self.most, self.digest = words, most, xxhash.xxh64_intdigest
        self.known: dict[bytes, int] = {}

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingles of a text, as rising numbers. A-Z count as lower case; words are what ASCII white
        space separates. A text of fewer words is one shingle; one without words has none."""
        own = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
        if not own:
            return np.zeros(0, np.uint64)
        known = self.known
        if len(known) > self.most:
            known.clear()
        for word in set(own).difference(known):
            known[word] = self.digest(word)
        hashes = np.fromiter(map(known.__getitem__, own), np.uint64, len(own))
        size = min(self.words, len(own))
        joined = np.full(len(own) - size + 1, size, np.uint64)
        for k in range(size):
            joined = _mixed(joined + hashes[k : len(hashes) - size + k + 1])
        return np.unique(joined)


def minhashes(shingles: np.ndarray, factors: np.ndarray = FACTORS) -> np.ndarray:
    own = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(own), 512):
        part = own[at : at + 512, None] * factors
        part ^= part >> np.uint32(15)
        np.minimum(least, part.min(0), out=least)
    return least


def collections(least: list[np.ndarray]) -> np.ndarray:
    """The hashes of each text's collections, from its minhashes."""
    parts = np.array(least, np.uint64).reshape(-1, COLLECTIONS, MINHASHES)
    halves = np.arange(COLLECTIONS, dtype=np.uint64)
    for k in range(MINHASHES):
        halves = _mixed(halves + parts[:, :, k])
    return halves.view(np.int64)


def bit_print(shingles: np.ndarray) -> np.ndarray:
    """A bit of each of many minhashes, as whole numbers of 64 bits."""
    least = minhashes(shingles, BIT_FACTORS).astype(np.uint64)
    return np.packbits((_mixed(least) & np.uint64(1)).astype(np.uint8)).view(np.int64)


def _prints(words: int):
    """n_shingles, the set's own hash, and the hashes of its collections."""

    @F.pandas_udf("n_shingles bigint, whole binary, halves array<bigint>")
    def prints(texts: pd.Series) -> pd.DataFrame:
        import xxhash

        shingler, sizes, wholes, least = Shingler(words), [], [], []
        for text in texts:
            own = shingler.shingles(text)
            sizes.append(len(own))
            wholes.append(xxhash.xxh3_128_digest(own.tobytes()))
            least.append(minhashes(own))
        return pd.DataFrame({"n_shingles": sizes, "whole": wholes, "halves": list(collections(least))})

    return prints("text")


def _sets(words: int):
    @F.pandas_udf("whole binary, shingles array<bigint>, bits array<bigint>")
    def sets(texts: pd.Series) -> pd.DataFrame:
        import xxhash

        shingler = Shingler(words)
        found = [shingler.shingles(text) for text in texts]
        return pd.DataFrame({
            "whole": [xxhash.xxh3_128_digest(own.tobytes()) for own in found], "shingles": [own.view(np.int64) for own in found],
            "bits": [bit_print(own) for own in found],
        })

    return sets("text")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once."""
    return rows.join(rows.groupBy(key).count().filter("count > 1").select(key), key, "left_semi")


def table_entries(classes: DataFrame) -> DataFrame:
    """(key, id, common) for every two collections of a document (id, halves) that others share, where the pair, which
    is the key, is shared too. ``common`` adds up how many documents share each of its collections."""
    halves = classes.select("id", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().filter("count > 1")
    own = halves.join(shared, "half").groupBy("id").agg(F.sort_array(F.collect_list("half")).alias("halves"), F.sum("count").alias("common"))
    pair = lambda half, other: F.struct(half.alias("low"), other.alias("high"))
    others = lambda half, k: F.transform(F.slice("halves", k + 2, F.lit(COLLECTIONS)), lambda other: pair(half, other))
    return _shared(own.select("id", "common", F.explode(F.flatten(F.transform("halves", others))).alias("key")), "key")


def shareable(sets: DataFrame) -> DataFrame:
    """(id, size, most): the size of each set (id, shingles), and how many of its shingles some other set holds."""
    once = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    own = once.filter("n = 1").groupBy("id").count()
    size = F.size("shingles").cast("bigint")
    return sets.join(own, "id", "left").select("id", size.alias("size"), (size - F.coalesce("count", F.lit(0))).alias("most"))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets (id, shingles) are similar enough: shared elements over all elements."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    every = F.size("of_a") + F.size("of_b") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(both >= F.lit(similarity) * every - 1e-9).select("a", "b")


def proposals(entries: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """One partner (a, b) for each document that meets another group. A table entry's host is its first
    document: at first that which has most in common with others, later by an order that changes with
    ``turn``. Of the hosts it meets, a document takes the first."""
    rows = entries.join(groups, "id")
    host = F.struct((F.xxhash64("id", F.lit(turn)) if turn else -F.col("common")).alias("order"), "id", "group")
    hosts = rows.groupBy("key").agg(F.min(host).alias("host"), F.min("group").alias("low"), F.max("group").alias("high"))
    hosts = hosts.filter("low != high").select("key", "host")
    return rows.join(hosts, "key").filter("group != host.group").groupBy(F.col("id").alias("a")).agg(F.min("host").getField("id").alias("b"))


def strangers(entries: DataFrame, groups: DataFrame, prints: DataFrame, similarity: float, block: int = BLOCK) -> DataFrame:
    """All pairs (a, b) of different groups that share a table entry, could share enough shingles, and
    agree in enough one-bit minhashes. ``prints`` has id, size, most (see ``shareable``), halves and bits.

    An entry's largest group is at home there and is dealt out in blocks; only the others, its
    guests, are copied to every block.
    """
    rows = entries.join(groups, "id")
    held = rows.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    held = held.groupBy("key").agg(F.max(F.struct("n", "group")).alias("home"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
    rows = rows.join(held.select("key", "home.group", F.ceil(F.col("home.n") / block).cast("int").alias("blocks")).withColumnRenamed("group", "home"), "key")
    guest = F.col("group") != F.col("home")
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = rows.select("key", "id", "group", guest.alias("guest"), F.explode(F.when(guest, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)).alias("block"))
    dealt = dealt.join(prints, "id").select(F.xxhash64("key", "block").alias("entry"), "key.*", *[c for c in dealt.columns if c != "key"], *prints.columns[1:])
    dealt = dealt.repartition("entry").sortWithinPartitions("entry")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _entries(batches):
            ids, group, size, most, block = (entry[name].to_numpy() for name in ("id", "group", "size", "most", "block"))
            guest, halves, bits = entry["guest"].to_numpy(), _matrix(entry["halves"]), _matrix(entry["bits"])
            key = np.array([entry["low"][0].as_py(), entry["high"][0].as_py()])
            for k in np.flatnonzero(guest).tolist():
                others = ~guest
                if not block[k]:  # guests meet each other in the first block
                    others[k + 1 :] = True
                rest = np.flatnonzero(others & (group != group[k]))
                both = np.minimum(most[rest], most[k])
                rest = rest[both >= similarity * (size[rest] + size[k] - both) - 1e-9]
                rest = rest[np.bitwise_count((bits[rest] ^ bits[k]).view(np.uint64)).sum(1) <= BITS * (1 - AGREEING)]
                # A pair that shares more than two collections is taken up where the lowest two meet.
                shared = np.where(halves[rest] == halves[k], halves[k], np.iinfo(np.int64).max)
                rest = rest[(np.partition(shared, 1, axis=1)[:, :2] == key).all(1)]
                if len(rest):
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(ids[rest], ids[k]), "b": np.maximum(ids[rest], ids[k])})

    return dealt.mapInArrow(compare, "a bigint, b bigint")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each table entry, from batches sorted by entry."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        entry = batch.column("entry").to_numpy()
        edges = [0, *(np.flatnonzero(entry[1:] != entry[:-1]) + 1).tolist(), len(entry)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if parts and parts[0].column("entry")[0].as_py() != entry[a]:
                yield pa.Table.from_batches(parts)
                parts = []
            parts.append(batch.slice(a, b - a))
    if parts:
        yield pa.Table.from_batches(parts)


def duplicate_groups(docs: DataFrame, folder: str, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles (distinct ones of ``words`` words),
    component_id (the smallest doc_id that links lead to, or its own) and kept (whether that is the row's own).

    Documents are linked if they share at least ``similarity`` of all their shingles. Those with equal
    sets are one class from the start. Texts without words, and null ones, are linked with
    nothing. Rows without doc_id have no component and are kept. ``folder`` is a new folder for tables
    of hashes and links.
    """
    path = lambda name: os.path.join(folder, name)
    prints = written(docs.select("doc_id", _prints(words).alias("own")).select("doc_id", "own.*"), path("prints"))
    named = prints.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    first = lambda name: F.any_value(name).alias(name)
    classes = named.groupBy("whole").agg(F.min("doc_id").alias("doc_id"), first("n_shingles"), first("halves"))
    classes = written(classes.withColumn("id", F.monotonically_increasing_id()), path("classes"))
    entries = written(table_entries(classes), path("entries"))
    nodes = written(entries.select("id").distinct(), path("nodes"))
    met = classes.join(nodes, "id").select("id", "doc_id", F.col("whole").alias("own"))
    texts = docs.select("doc_id", "text").join(met, "doc_id").select("id", "own", _sets(words).alias("found"))
    # Of several texts with one doc_id, the one that made the class counts.
    right = F.when(F.col("found.whole") == F.col("own"), F.struct("found.shingles", "found.bits"))
    sets = written(texts.groupBy("id").agg(F.any_value(right, F.lit(True)).alias("own")).select("id", "own.*"), path("sets"))
    # Where too few shingles are held by others, no link is possible.
    likely = shareable(sets).filter(F.col("most") >= F.lit(similarity) * F.col("size") - 1e-9).join(classes.select("id", "halves"), "id").join(sets.select("id", "bits"), "id")
    likely = written(likely, path("likely"))
    nodes = likely.select("id")
    entries = entries.join(nodes, "id", "left_semi")

    links, groups, turn, last = [], nodes.withColumn("group", F.col("id")), 0, False
    while not last:
        pairs = written(proposals(entries, groups, turn), path(f"pairs-{turn}"))
        links.append(written(confirmed(pairs, sets, similarity), path(f"links-{turn}")))
        if last := links[-1].count() <= FEW * pairs.count():
            # Most of those who still meet strangers are unlike them.
            groups = _joined(nodes, links, path("near-groups"))
            links.append(written(confirmed(strangers(entries, groups, likely, similarity), sets, similarity), path("last-links")))
        groups = _joined(nodes, links, path(f"groups-{turn}"))
        turn += 1
    of_class = classes.join(groups, "id", "left").select("whole", "doc_id", F.coalesce("group", "id").alias("group"))
    smallest = of_class.groupBy("group").agg(F.min("doc_id").alias("component"))
    of_class = of_class.select("whole", "group").join(smallest, "group").select("whole", "component")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return prints.join(of_class, "whole", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _joined(nodes: DataFrame, links: list[DataFrame], folder: str) -> DataFrame:
    """(id, group) of every node: those that links join have one group."""
    both = reduce(DataFrame.unionByName, links)
    both = both.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(both.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    found = connected_components(both.select(F.col("src").alias("node")).distinct(), both).select(F.col("node").alias("id"), "component_id")
    return written(nodes.join(found, "id", "left").select("id", F.coalesce("component_id", "id").alias("group")), folder)
