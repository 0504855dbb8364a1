"""A Merkle manifest of documents: one root for the whole set, and a proof for each document.

Each source has a tree over its documents, and one more tree joins the sources. Every three
neighbours share a parent, until one node is left.

A document's rank in its source, written in base three, is its way down the tree. The digits are
columns. Grouping the lowest digit away puts up to three nodes into their parent, as structs, and
doing so for each digit leaves one row for a block of neighbours with all its nodes inside. Blocks
have a fixed size, so no row grows with a source; their tops are the leaves of the next storey.
Proofs come from unfolding the blocks again, so documents are never joined with each other.
"""

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written

#: Nodes that share a parent.
FANOUT = 3
#: Levels of nodes in one block, and the most leaves that it holds.
DIGITS = 6
SPAN = FANOUT**DIGITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values: ``-`` for null, else the value's length in bytes, a colon and the value."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``rank``, a row's place in its ``tree`` by ``order`` (from 0), and ``size``, the rows of that tree.

    Rows are dealt out by range, so a large tree is sorted by many tasks, and each part then needs
    to know only how many rows of its trees lie in the parts before.
    """
    ranged = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "_row")
    ranged = ranged.sortWithinPartitions("tree", *order).drop("_row").withColumn("_place", F.monotonically_increasing_id())
    # The upper bits of a place are the part's number.
    placed = written(ranged, folder).withColumn("_part", F.shiftright("_place", 33))
    runs = placed.groupBy("tree", "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_part"]).select(
        *rows.columns, "size", (F.col("_place") - F.col("_first") + F.col("_before")).alias("rank")
    )


def roll_up(nodes: DataFrame) -> DataFrame:
    """Blocks (tree, size, block, node) of ``nodes`` (tree, size, rank, hash, own): neighbours with all their
    parents. A node is a struct of its hash and its children; at the bottom, of its hash and ``own``."""
    digits = [f"digit{k}" for k in range(DIGITS)]
    digit = lambda k: F.pmod(F.floor(F.col("rank") / FANOUT**k), F.lit(FANOUT)).cast("tinyint").alias(digits[k])
    rows = nodes.select(
        "tree", "size", F.floor(F.col("rank") / SPAN).alias("block"), *map(digit, range(DIGITS)), F.struct("hash", "own").alias("node")
    ).repartition("tree", "block")
    for k in range(DIGITS):
        keys = ["tree", "size", "block", *digits[k + 1 :]]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(digits[k], "node"))).alias("kids"))
        # A tree with one node left has its root already.
        parent = F.sha2(F.array_join("kids.node.hash", ""), 256)
        own = F.when(F.col("size") > FANOUT**k, parent).otherwise(F.col("kids")[0]["node"]["hash"])
        rows = rows.select(*keys, F.struct(own.alias("hash"), "kids").alias("node"))
    return rows


def climb(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The storeys of all trees, lowest first, each a table of blocks; the last has one block for each tree."""
    storeys = []
    while True:
        blocks = written(roll_up(nodes), os.path.join(folder, f"storey-{len(storeys)}"))
        storeys.append(blocks)
        if not blocks.agg(F.max("block")).first()[0]:
            return storeys
        nodes = blocks.select(
            "tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("block").alias("rank"), "node.hash", F.col("block").alias("own")
        )


def unfold(blocks: DataFrame) -> DataFrame:
    """(tree, top, own, steps) of every leaf in ``blocks``, which also have ``top`` and the ``steps`` from
    the block up. A step is the text of the siblings' hashes before a node and after it."""
    for k in reversed(range(DIGITS)):
        hashes = F.col("node.kids.node.hash")

        def down(kid, place):
            step = F.struct(
                F.array_join(F.slice(hashes, F.lit(1), place), "").alias("before"),
                F.array_join(F.slice(hashes, place + 2, F.lit(FANOUT)), "").alias("after"),
            )
            steps = F.when(F.col("size") > FANOUT**k, F.concat(F.array(step), "steps")).otherwise(F.col("steps"))
            return F.struct(kid["node"].alias("node"), steps.alias("steps"))

        blocks = blocks.select("tree", "top", "size", F.explode(F.transform("node.kids", down)).alias("down")).select("tree", "top", "size", "down.*")
    return blocks.select("tree", "top", "node.own", "steps")


def descend(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, top, own, steps) of every leaf. ``above`` (tree, top, steps) says what each tree hangs from."""
    found = storeys[-1].join(above, "tree")
    for lower in reversed(storeys[:-1]):
        tops = unfold(found).withColumnRenamed("own", "block")
        found = lower.join(tops, ["tree", "block"])
    return unfold(found)


def prove(docs: DataFrame, folder: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, leaf, subroot (of the document's source), root, steps (the proof) and the columns ``carried`` of
    each row of ``docs``. ``fold`` leads from a leaf and its steps to the root.

    Leaves of a source are in order of doc_id, rows without one first; equal ids are in order of their
    hashes, so repeated rows have a leaf each. Rows without source form a source of their own, the first.
    Null and empty texts differ. An empty table gives no rows. ``folder`` is a new folder for the trees.
    """
    nothing = F.array().cast(STEPS)
    leaves = docs.select(F.struct("source").alias("tree"), "doc_id", leaf_hash(*map(F.col, FIELDS)).alias("leaf"), F.struct(*carried, F.lit(0).alias("_")).alias("carried"))
    leaves = numbered(written(leaves, os.path.join(folder, "leaves")), ["doc_id", "leaf"], os.path.join(folder, "ranked-leaves"))
    storeys = climb(
        leaves.select("tree", "size", "rank", F.col("leaf").alias("hash"), F.struct("doc_id", "leaf", "carried").alias("own")),
        os.path.join(folder, "sources"),
    )
    subroots = storeys[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("own"), F.col("node.hash").alias("hash"))
    subroots = numbered(subroots, ["own"], os.path.join(folder, "subroots"))
    upper = climb(subroots.withColumn("own", F.struct("own", "hash")), os.path.join(folder, "corpus"))
    roots = descend(upper, upper[-1].select("tree", F.col("node.hash").alias("top"), nothing.alias("steps")))
    above = roots.select(F.col("own.own").alias("tree"), F.struct(F.col("own.hash").alias("subroot"), F.col("top").alias("root")).alias("top"), "steps")
    above = written(above, os.path.join(folder, "roots"))
    proofs = descend(storeys, above)
    return proofs.select("own.doc_id", "own.leaf", "top.*", "steps", *[F.col(f"own.carried.{name}") for name in carried])


def check_copies(docs: DataFrame, folder: str) -> DataFrame:
    """Checks a copy of each text, in column ``received``, by the manifest of ``docs``: doc_id, leaf, subroot, root,
    proof_sha256 (hash of the siblings' hashes), folded_root (where the copy's leaf leads) and verified.
    Rows are treated as by ``prove``."""
    received = leaf_hash(*[F.col("received" if name == "text" else name) for name in FIELDS])
    proofs = prove(docs.withColumn("_received", received), folder, ("_received",))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("_received"), F.col("steps")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
