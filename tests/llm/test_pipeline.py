"""The whole way from documents to sequences. Texts and the credential are made up."""

import random

import corpus_pipeline
from tokenizers import Tokenizer

from riskfeeds.llm import tables, tokens


def test_what_is_kept_is_in_the_sequences(spark, scratch):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(800)]
    good = lambda: " ".join(rng.choices(words, k=80)) + "."
    bad = lambda: " ".join(word.upper() + "!!" for word in rng.choices(words, k=80))
    texts = {k: good() if k % 5 else bad() for k in range(400)}
    item = good()
    texts |= {401: texts[1], 402: f"{good()} {item}", 403: f"{good()} password=hunter2zz9x {good()}"}
    rows = [(k, text, "en", f"s{k % 9}", len(text)) for k, text in texts.items()]
    rows += [(2, texts[2], "en", "s2", len(texts[2])), (None, good(), None, None, None)]
    for name, table in {
        "documents": rows, "benchmark": [(1, item)], "labels": [(k, int(k % 5 > 0), 0) for k in range(0, 400, 2)],
    }.items():
        spark.createDataFrame(table, tables.SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    sequences = corpus_pipeline.run(spark, scratch).collect()
    decode = Tokenizer.from_file(tokens.default_tokenizer()).decode
    found = [(doc, row.ids[a:b]) for row in sequences for doc, a, b in zip(row.doc_id, row.offset, [*row.offset[1:], len(row.ids)])]
    kept = [doc for doc, _ in found]
    assert len(kept) == len(set(kept)) and None in kept and 1 in kept and 401 not in kept and 402 not in kept
    clean = {k for k in range(1, 400) if k % 5}
    assert len(clean & set(kept)) >= 0.95 * len(clean) and len(set(range(0, 400, 5)) & set(kept)) <= 4
    told = decode(next(ids for doc, ids in found if doc == 403))
    assert "hunter2" not in told and "secret" in told
    encoder = tokens.encoder(tokens.default_tokenizer())
    assert all(len(ids) == len(encoder.encode(texts[doc])) // 4 + 1 for doc, ids in found if doc in clean)
