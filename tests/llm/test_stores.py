"""Near copies, neighbours, packing, token files, shards and the prefix tree, against plain versions. Texts are made up."""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskfeeds.llm import learned_partitions, pattern_packing, prefix_tree, simhash_pivots, token_files, tokens, virtual_slots

ODD = [None, "", " \n", "İstanbul, ΣΑΣ. ﬁ ½.", "don't. I'll, x", "<|endoftext|>A. <|ENDOFTEXT|>", "word " * 5000, "a.,b\tc d"]


def documents(spark, n=120):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(n)]
    for k in range(0, n, 4):  # near copies
        own = texts[k].split()
        texts.append(" ".join([*own[:-1], "changed"]))
    rows = list(enumerate(texts + ODD + [texts[0]] * 20))
    return rows + rows[-2:], spark.createDataFrame(rows + rows[-2:], "doc_id long, text string").withColumn("length", F.lit("clash"))


def components(prints: dict[int, int], linked) -> dict[int, int]:
    ids, root = sorted(prints), {k: k for k in prints}
    top = lambda k: k if root[k] == k else top(root[k])
    for a in ids:
        for b in ids:
            if a < b and linked(prints[a], prints[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {k: top(k) for k in ids}


def test_fingerprints_and_groups(spark, scratch):
    rows, docs = documents(spark)

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {doc: plain(text) for doc, text in rows}
    expected = components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    got = simhash_pivots.duplicate_groups(docs, f"{scratch}/a").collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got} == {(d, prints[d], expected[d]) for d in prints}
    kept = simhash_pivots.keep_one_of_each(docs, f"{scratch}/b")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash_pivots.duplicate_groups(docs.limit(0), f"{scratch}/c").count() == 0


def test_one_row_of_each_group_stays(spark, scratch):
    text = " ".join(f"word{k}" for k in range(300))
    rows = [(4, text), (3, text), (3, text), (3, text + " more"), (None, text), (None, "alone"), (None, "alone"), (5, "other"), (5, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("clash"), "fingerprint": F.lit("clash")})
    kept = simhash_pivots.keep_one_of_each(docs.repartition(3), scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text[:5]) for r in kept.collect()) == [(0, "alone"), (3, "word0"), (5, "other")]


@pytest.mark.parametrize("block", [4096, 8])
def test_links_connect_all_close_fingerprints(spark, block):
    rng = random.Random(5)
    prints = {}
    for centre in range(6):
        base = rng.getrandbits(64)
        for _ in range(30):
            prints[len(prints)] = base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
    prints = {k: v for k, v in prints.items() if v not in [prints[j] for j in range(k)]}
    classes = spark.createDataFrame([(k, v - 2**64 * (v >> 63)) for k, v in prints.items()], "id long, fingerprint long")
    edges = {tuple(row) for row in simhash_pivots.linked_fingerprints(classes, 4, block).collect()}
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in edges)
    found = components({k: k for k in prints}, lambda a, b: (a, b) in edges)
    assert found == components(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_neighbours(spark, scratch):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(40, 8))[rng.integers(0, 40, 1500)] + 0.3 * rng.normal(size=(1500, 8))).astype(np.float32)
    x[7] = x[3]
    rows = [(k, own.tolist()) for k, own in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [1.0] * 7 + [None]), (9004, [float("nan")] * 8), (9005, [1.0]), (9006, [])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<float>")
    got = learned_partitions.search(table, table.filter("vec_id % 50 = 0 OR vec_id > 9000"), f"{scratch}/a").collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    found = 0
    for query in range(0, 1500, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        score = unit @ unit[query]
        np.testing.assert_allclose([s for *_, s in own], [score[v] for _, v, _ in own], atol=1e-12)
        assert [r for r, *_ in own] == [1, 2, 3, 4, 5] and query not in [v for _, v, _ in own]
        score[query] = -2
        found += len({v for _, v, _ in own} & set(np.lexsort((np.arange(1500), -score))[:5].tolist()))
    assert len(got) == 150 and found >= 0.9 * 150
    few = table.filter("vec_id IN (0, 1, 2)")
    assert sorted((r.query_id, r["rank"]) for r in learned_partitions.search(few, few, f"{scratch}/b").collect()) == [(q, r) for q in range(3) for r in (1, 2)]
    assert learned_partitions.search(table.limit(0), table, f"{scratch}/c").count() == 0


def whole_ids(rows):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return [(doc, tokenizer.encode(text or "", add_special_tokens=False).ids) for doc, text in rows]


def test_packing_places_every_token_once(spark, scratch):
    rows, docs = documents(spark)
    name = tokens.default_tokenizer()
    placed = pattern_packing.pack_documents(docs, name, f"{scratch}/a", size=256, with_ids=True).collect()
    ends = {}
    for row in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0) and row.length == len(row.ids) <= 256
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        ends[row.sequence_id] = row.offset + row.length
    pieces = sorted((row.doc_id, row.start, row.ids) for row in placed)
    expected = sorted((doc, at, [*ids, 0][at : at + 256]) for doc, ids in whole_ids(rows) for at in range(0, len(ids) + 1, 256))
    assert pieces == expected
    total = sum(ends.values())
    assert max(ends.values()) <= 256 and len(ends) <= 1.02 * total / 256 + 1
    assert pattern_packing.pack_documents(docs.limit(0), name, f"{scratch}/b").count() == 0


def test_filled_sequences_hold_every_row(spark, scratch):
    """Repeated rows and rows without an id too."""
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e"), (None, "f " * 40), (None, None), (None, None), (2, "")]
    name = tokens.default_tokenizer()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    stretches = []
    for row in pattern_packing.fill_sequences(docs, name, scratch, size=16).collect():
        assert len(row.ids) <= 16
        stretches += [(str(doc), row.ids[a:b]) for doc, a, b in zip(row.doc_id, row.offset, [*row.offset[1:], len(row.ids)])]
    assert sorted(stretches) == sorted((str(doc), [*ids, 0][at : at + 16]) for doc, ids in whole_ids(rows) for at in range(0, len(ids) + 1, 16))


@pytest.mark.parametrize("end_id, kind", [(0, "smallint"), (65_535, "smallint"), (70_000, "int")])
def test_ids_travel_in_two_bytes_where_they_fit(spark, scratch, end_id, kind):
    rows, docs = documents(spark)
    found = pattern_packing.fill_sequences(docs, tokens.default_tokenizer(), scratch, size=256, end_id=end_id).collect()
    assert spark.read.parquet(f"{scratch}/pieces").schema["ids"].dataType.elementType.simpleString() == kind
    expected = sorted(one for _, ids in whole_ids(rows) for one in [*ids, end_id])
    assert max(expected) > 32_767 and sorted(one for row in found for one in row.ids) == expected


def test_tokens_stay_out_of_python_when_pieces_are_placed(spark, scratch):
    _, docs = documents(spark)
    placed = pattern_packing.pack_documents(docs, tokens.default_tokenizer(), scratch, size=256, with_ids=True)
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert "place(length" in plan and "MapInArrow" not in plan


def test_plans_use_every_length_exactly():
    rng = np.random.default_rng(2)
    for size in (7, 64, 300):
        counts = np.append(0, rng.integers(0, 40, size))
        plan, used = pattern_packing.plan_sequences(counts, size), np.zeros(size + 1, int)
        for repeats, pattern in plan:
            assert sum(pattern) <= size
            for length in pattern:
                used[length] += repeats
        assert (used == counts).all()
        assert sum(repeats for repeats, _ in plan) <= 1.05 * max((counts * np.arange(size + 1)).sum() / size, counts[size // 2 + 1 :].sum()) + 1


def test_token_files_round_trip(spark, scratch):
    rows, docs = documents(spark)
    token_files.write_token_files(docs, f"{scratch}/a", tokens.default_tokenizer(), end_id=1)
    index = spark.read.schema(token_files.INDEX).parquet(f"{scratch}/a/index").orderBy("base").collect()
    back = [(doc, file.base + at, ids.tolist()) for file in index for doc, at, ids in token_files.read_documents(f"{scratch}/a", file.file, file.width)]
    expected = [[*ids, 1] for _, ids in whole_ids(sorted(rows, key=lambda row: row[0]))]
    assert [ids for *_, ids in back] == expected and [doc for doc, *_ in back] == sorted(doc for doc, _ in rows)
    assert [start for _, start, _ in back] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert token_files.describe_token_files(spark, f"{scratch}/a").count() == len(rows)
    token_files.write_token_files(docs.limit(0), f"{scratch}/b", tokens.default_tokenizer(), end_id=1)
    assert token_files.describe_token_files(spark, f"{scratch}/b").count() == 0


def test_shards_are_even_and_rebalancing_moves_little(spark, scratch):
    rows, docs = documents(spark, 2000)
    got = virtual_slots.assign_shards(docs.filter("length(text) < 5000 OR text IS NULL"), 4, scratch).collect()
    sizes = [sum(r["size"] for r in got if r.shard == shard) for shard in range(4)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for shard in range(4):
        assert sorted(r.place for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    saved = virtual_slots.load_map(spark, f"{scratch}/slot_map", 2)
    loads = {slot: 100 + slot % 7 for slot in saved}
    even = virtual_slots.rebalance(loads, saved, 4)
    grown = virtual_slots.rebalance(loads, even, 5)
    moved = [slot for slot in grown if grown[slot] != even[slot]]
    assert len(moved) < 1.02 * len(grown) / 5 and sum(grown[slot] == 4 for slot in moved) > 0.98 * len(moved)
    assert 4 not in (back := virtual_slots.rebalance(loads, grown, 4)).values() and all(back[s] == grown[s] for s in grown if grown[s] < 4)


def test_next_run_edits_the_stored_slot_map(spark, scratch):
    _, docs = documents(spark, 2000)
    docs = docs.filter("length(text) < 5000 OR text IS NULL")
    runs = [
        {r.doc_id: (r.shard, r["size"]) for r in virtual_slots.assign_shards(own, shards, f"{scratch}/{k}", maps=f"{scratch}/maps").collect()}
        for k, (own, shards) in enumerate([(docs.filter("doc_id % 20 > 0"), 16), (docs, 16), (docs, 17)])
    ]
    total = sum(size for _, size in runs[2].values())
    moved = lambda a, b: [doc for doc in a if a[doc][0] != b[doc][0]]
    assert virtual_slots.latest_version(spark, f"{scratch}/maps") == 4
    assert sum(runs[1][doc][1] for doc in moved(*runs[:2])) < 0.05 * total
    assert sum(runs[2][doc][1] for doc in moved(*runs[1:])) < 1.2 * total / 17
    assert {runs[2][doc][0] for doc in moved(*runs[1:])} >= {16}


def test_many_equal_vectors_give_the_smallest_ids(spark, scratch):
    rows = [(k, [1.0, 2.0] if k % 2 else [2.0, float(k)]) for k in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = learned_partitions.search(table, table.filter("vec_id IN (1, 399)"), scratch).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [
        *((1, n + 1, v) for n, v in enumerate([3, 4, 5, 7, 9])), *((399, n + 1, v) for n, v in enumerate([1, 3, 4, 5, 7])),
    ]


def test_prefix_tree_holds_shared_turns_once(spark, scratch):
    chats = {
        1: [("system", "be kind"), ("user", "hi"), ("assistant", "hello <|im_end|>")], 2: [("system", "be kind"), ("user", "hi"), ("assistant", "hey")],
        3: [("system", "be kind")], 4: [("user\n<|n", None), ("assistant", "é🙂\n<||x")], 5: [("system", "be kind"), ("user", "hi"), ("assistant", "hey"), ("user", "bye")],
    }
    rows = [(chat, turn, *own) for chat, turns in chats.items() for turn, own in enumerate(turns)] + [(None, 0, "user", "lost")]
    name = prefix_tree.default_tokenizer()
    prefix_tree.build_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), scratch, name)
    nodes = spark.read.parquet(f"{scratch}/nodes").collect()
    assert len(nodes) == 7  # three shared by most, two answers, one goodbye, and the two of the fourth chat, less one answer shared
    segments = {row.conv_id: row for row in spark.read.parquet(f"{scratch}/segments").collect()}
    sequence = {}
    for node in nodes:
        own = segments[node.conv_id]
        sequence |= {own.start + node.position - own.position + k: t for k, t in enumerate(node.ids)}
    assert sorted(sequence) == list(range(sum(len(node.ids) for node in nodes)))
    decode = Tokenizer.from_file(name).decode
    for chat, own in segments.items():
        seen = [sequence[k] for a in own.ancestors for k in range(a.start, a.end)]
        assert len(seen) == own.position
        text = decode(seen + [sequence[own.start + k] for k in range(own.length)], skip_special_tokens=False)
        expected = "".join(prefix_tree.header(r) + prefix_tree.escape(t or "") + "<|im_end|>\n" for r, t in chats[chat])
        assert text == expected
    got = {row.conv_id: row for row in prefix_tree.read_conversations(spark, scratch, name).collect()}
    assert set(got) == set(chats) and got[4].loss_chars == len("é🙂\n<||x") and got[3].loss_chars == 0
