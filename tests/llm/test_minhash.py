"""MinHash groups against comparing all pairs of sets. Texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfeeds.llm import tensored_minhash as minhash


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size):
    sets = [(doc, plain_set(text, size)) for doc, text in rows]
    root = list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, (_, one) in enumerate(sets):
        for b, (_, other) in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other):
                root[top(a)] = top(b)
    least = {}
    for k, (doc, _) in enumerate(sets):
        least[top(k)] = min(doc, least.get(top(k), doc))
    return [(doc, len(own), least[top(k)], doc == least[top(k)]) for k, (doc, own) in enumerate(sets)]


def families(rng):
    """Texts in families: stars around one text, chains of small steps, and relatives just under the limit."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    texts = []
    for family in range(30):
        text = rng.choices(words, k=rng.randint(12, 160))
        for _ in range(rng.randint(1, 25)):
            own = list(text)
            for _ in range(rng.randint(0, max(1, len(own) // (10 if family % 3 else 6)))):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
            if family % 5 == 0:
                text = own
    return texts


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_comparing_all_pairs(spark, scratch, size):
    rng = random.Random(size)
    texts = families(rng) + [None, "", " \n", "one", "ONE", "one two", "one  Two", "é 🙂 x", "É 🙂 x", "word " * 9000]
    rng.shuffle(texts)
    rows = [(k, text) for k, text in enumerate(texts)]
    rows += rows[:5] + [(7, texts[20]), (7, "another text of the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({name: F.lit("clash") for name in ("id", "key", "group", "whole")})
    got = minhash.duplicate_groups(docs.repartition(3), f"{scratch}/a", words=size).collect()
    expected = sorted(plain_groups(rows, size))
    assert sorted(map(tuple, got)) == expected
    assert len({row[2] for row in expected}) < len(texts) - 50


def test_rows_without_id_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (2, "A b c")], "doc_id long, text string")
    got = sorted(map(tuple, minhash.duplicate_groups(docs, f"{scratch}/a").collect()), key=str)
    assert got == [(2, 1, 2, True), (3, 1, 2, False), (None, 1, None, True), (None, 1, None, True)]
    assert minhash.duplicate_groups(docs.limit(0), f"{scratch}/b").count() == 0


def test_last_comparison_takes_up_every_pair_of_strangers_once(spark):
    """All pairs across groups that share two collections, in whatever blocks an entry is dealt out."""
    rng = random.Random(9)
    halves = {k: [rng.randrange(3) + 10 * place for place in range(5)] for k in range(60)}
    groups = {k: 100 if rng.random() < 0.7 else rng.randrange(101, 105) for k in range(60)}
    prints = spark.createDataFrame([(k, 10, 10, own, [0]) for k, own in halves.items()], "id long, size long, most long, halves array<long>, bits array<long>")
    table = spark.createDataFrame(list(groups.items()), "id long, group long")
    expected = sorted((a, b) for a in halves for b in range(a + 1, 60) if groups[a] != groups[b] and len({*halves[a]} & {*halves[b]}) > 1)
    for block in (2048, 7):
        found = minhash.strangers(minhash.table_entries(prints), table, prints, 0.8, block)
        assert sorted(map(tuple, found.collect())) == expected


def test_shingles_that_others_hold(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3]), (2, [2, 3]), (3, [4, 5])], "id long, shingles array<long>")
    assert sorted(map(tuple, minhash.shareable(sets).collect())) == [(1, 3, 2), (2, 2, 2), (3, 2, 0)]


def test_bits_agree_with_similarity():
    rng = np.random.default_rng(2)
    for shared, expected in ((80, 0.9), (50, 0.75), (0, 0.5), (100, 1.0)):
        x = rng.integers(0, 2**64, 100, dtype=np.uint64)
        # Of 100 different shingles the first ones are in both sets.
        cut = shared + (100 - shared) // 2
        a, b = minhash.bit_print(np.sort(x[:cut])), minhash.bit_print(np.sort(np.concatenate([x[:shared], x[cut:]])))
        assert abs(1 - np.bitwise_count((a ^ b).view(np.uint64)).sum() / minhash.BITS - expected) < 0.06
