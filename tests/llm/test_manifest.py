"""The manifest of documents against a tree built by hand. Texts are made up."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from riskfeeds.llm import merkle_manifest as merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and each leaf's steps."""
    steps, nodes = [[] for _ in leaves], [(own, [k]) for k, own in enumerate(leaves)]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    steps[leaf].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1 :])))
            parents.append((digest(*(h for h, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = parents
    return nodes[0][0], steps


def test_manifest_equals_a_tree_built_by_hand(spark, scratch):
    rng = random.Random(1)
    sizes = {None: 5, "": 1, "a": 800, "é🙂": 28, "z": 3, "b": 9, "c": 10}
    texts = [None, "", "one\ntwo", "é\n🙂", "plain", "x " * 30_000]
    rows = [(k, source, rng.choice(["en", None]), rng.choice([None, k]), rng.choice(texts)) for k, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += rows[100:103] + [(None, "b", None, None, "no id"), (100, "a", "en", 1, "same id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.repartition(5).withColumns({name: F.lit("clash") for name in ("size", "rank", "node", "tree", "own", "hash")})
    received = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.check_copies(docs.withColumn("received", received), f"{scratch}/a").collect()

    order = lambda v: (v is not None, (v or "").encode() if not isinstance(v, int) else v)
    doc = lambda row: (row[0] is not None, row[0] or 0, plain_leaf(*row))
    sources = [(source, sorted(own, key=doc)) for source, own in groupby(sorted(rows, key=lambda r: order(r[1])), key=lambda r: r[1])]
    trees = [plain_tree([plain_leaf(*row) for row in own]) for _, own in sources]
    root, above = plain_tree([subroot for subroot, _ in trees])
    expected = []
    for (_, own), (subroot, proofs), upper in zip(sources, trees, above):
        for row, proof in zip(own, proofs):
            steps = proof + upper
            copy = row[4].replace("\n", "") if row[4] and row[0] is not None and row[0] % 2 == 0 else row[4]
            folded = plain_leaf(*row[:4], copy)
            for before, after in steps:
                folded = digest(before, folded, after)
            expected.append((row[0], plain_leaf(*row), subroot, root, digest(*(b + a for b, a in steps)), folded, copy == row[4]))
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert merkle.check_copies(docs.limit(0).withColumn("received", F.col("text")), f"{scratch}/b").count() == 0


def test_one_document_is_its_own_root(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "en", 2, "hi")], "doc_id long, source string, lang string, n_chars long, text string")
    row = merkle.prove(docs, scratch).first()
    assert row.leaf == row.subroot == row.root == plain_leaf(1, "a", "en", 2, "hi") and row.steps == []
