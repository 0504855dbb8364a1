"""Conversations as training text in a prefix tree: turns that several share are written once.

Conversations that begin with the same turns share the nodes of those turns. All nodes lie in one
sequence of tokens, depth first, so each conversation's own turns are one unbroken stretch (its
segment). A segment carries the position its first token has in the conversation, and the
intervals of the sequence that hold its ancestors: its tokens attend to those and to earlier
tokens of the segment.

A turn is written as ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new line. Inside
texts and roles ``<|`` becomes ``<||``, so that none can pass for a mark.
"""

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written

BEGIN, END = "<|im_start|>", "<|im_end|>"
NODES = "node string, conv_id bigint, position bigint, length bigint, loss_from int, loss_to int, ids array<int>"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def default_tokenizer() -> str:
    """A byte-level tokenizer, whose ids give back every text exactly, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def header(role: str) -> str:
    """The opening mark of a turn. A role's line breaks become ``<|n``, which no escaped role holds."""
    return BEGIN + escape(role).replace("\n", "<|n") + "\n"


def parse_turn(written_turn: str) -> tuple[str, str]:
    """Role and text of one written turn."""
    role, _, text = written_turn.removeprefix(BEGIN).partition("\n")
    return unescape(role.replace("<|n", "\n")), unescape(text.removesuffix(END + "\n"))


def build_tree(conversations: DataFrame, folder: str, tokenizer: str) -> None:
    """Writes the prefix tree of ``conversations`` (conv_id, turn, role, text) to ``folder``, a new folder:

    * ``nodes``: each different turn with the turns before it: node, the conversation whose segment holds it,
      position, length, ids, and the part of the ids under the loss mask (the text of assistant turns);
    * ``segments``: conv_id, start in the sequence, position, length, and ``ancestors``, the intervals to attend to;
    * ``turns``: the node of each turn of each conversation.

    Turns go by ``turn``, nulls first, ties by role and text; repeated rows are repeated turns. Null texts
    and roles count as empty. Rows without conv_id are left out. Of conversations with equal
    turns one has a segment.
    """

    def walk(batches):
        encode = _tokenizer(tokenizer)
        current, chain, depth, position = None, b"", 0, 0
        for batch in batches:
            rows = []
            for row in batch.select(["conv_id", "role", "text"]).to_pylist():
                role, text = row["role"] or "", row["text"] or ""
                if row["conv_id"] != current:
                    current, chain, depth, position = row["conv_id"], b"", 0, 0
                own = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
                chain = hashlib.sha256(chain + own).digest()
                parts = [e.ids for e in encode.encode_batch([header(role), escape(text), END + "\n"], add_special_tokens=False)]
                begin, end = len(parts[0]), len(parts[0]) + len(parts[1])
                ids = parts[0] + parts[1] + parts[2]
                masked = (begin, end) if role == "assistant" else (0, 0)
                rows.append((chain[:16].hex(), current, position, len(ids), *masked, ids, depth))
                depth, position = depth + 1, position + len(ids)
            if rows:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.int32()]
                names = ["node", "conv_id", "position", "length", "loss_from", "loss_to", "ids", "depth"]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)

    at = lambda name: os.path.join(folder, name)
    ordered = conversations.select("conv_id", "turn", "role", "text").filter(F.col("conv_id").isNotNull())
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    turns = written(ordered.mapInArrow(walk, f"{NODES}, depth int"), at("encoded"))
    owners = turns.groupBy("node").agg(F.min("conv_id").alias("owner"))
    path = written(turns.select("node", "conv_id", "depth", "position", "length").join(owners, "node"), at("turns"))
    held = path.filter("owner = conv_id").select("node", "conv_id", "depth")
    turns.join(held, ["node", "conv_id", "depth"]).drop("depth").write.parquet(at("nodes"))
    # A conversation's way down the tree: stretches of segments, the last of them its own if it has any.
    stretches = path.groupBy("conv_id", "owner").agg(F.min("position").alias("position"), F.sum("length").alias("length"))
    ways = stretches.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("position", "owner", "length"))).alias("way"))
    own = F.element_at("way", -1)
    ways = ways.filter(own["owner"] == F.col("conv_id"))
    # Depth first: a segment, then those that branch off it, the last branch first.
    key = F.transform("way", lambda s: F.struct((-s["position"]).alias("branch"), s["owner"].alias("owner")))
    laid = ways.select("conv_id", "way", own["position"].alias("position"), own["length"].alias("length"), key.alias("key"))
    laid = written(laid.repartitionByRange("key").withColumn("part", F.spark_partition_id()), at("order"))
    sums = laid.groupBy("part").agg(F.sum("length").alias("sum"))  # a row for each partition
    bases = sums.select("part", (F.sum("sum").over(Window.orderBy("part")) - F.col("sum")).alias("base"))
    before = F.sum("length").over(Window.partitionBy("part").orderBy("key")) - F.col("length")
    placed = laid.withColumn("before", before).join(F.broadcast(bases), "part")
    placed = written(placed.select("conv_id", (F.col("base") + F.col("before")).alias("start"), "position", "length", "way"), at("placed"))
    above = placed.select("conv_id", F.explode("way").alias("s")).filter("s.owner != conv_id")
    starts = placed.select(F.col("conv_id").alias("owner"), "start")
    above = above.select("conv_id", "s.owner", "s.length").join(starts, "owner")
    above = above.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("ancestors"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    placed.drop("way").join(above, "conv_id", "left").withColumn("ancestors", F.coalesce("ancestors", none)).write.parquet(at("segments"))


def read_conversations(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    """What the tree in ``folder`` holds for each conversation: conv_id, n_turns, turns_sha256 (of role, new
    line, text and new line of each turn), loss_chars and loss_sha256 (of the text under the loss
    mask), and formatted_chars."""

    def read(batches):
        decode = _tokenizer(tokenizer).decode
        current, state = None, None

        def done():
            turns, all_turns, chars, masked, formatted = state
            return current, turns, all_turns.hexdigest(), chars, masked.hexdigest(), formatted

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    if state:
                        rows.append(done())
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = row["ids"]
                text = decode(ids, skip_special_tokens=False)
                role, said = parse_turn(text)
                loss = unescape(decode(ids[row["loss_from"] : row["loss_to"]], skip_special_tokens=False))
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(text)
            yield _summary(rows)
        if state:
            yield _summary([done()])

    turns = spark.read.parquet(os.path.join(folder, "turns")).select("conv_id", "depth", "node")
    nodes = spark.read.parquet(os.path.join(folder, "nodes")).select("node", "ids", "loss_from", "loss_to")
    ordered = turns.join(nodes, "node").repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return ordered.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _summary(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds)], names)
