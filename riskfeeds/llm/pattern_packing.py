"""Packing documents into sequences by length patterns fitted with non-negative least squares.

Only the histogram of lengths decides how sequences are filled, so the plan's size depends
on the sequence length and not on the number of documents:

1. enumerate the patterns of one to three lengths that fill a sequence exactly;
2. find how often to use each pattern so that together they use the lengths as often as
   the corpus has them (non-negative least squares);
3. round the counts to whole sequences, never using more of a length than there is;
4. pack what is left, longest first, each into the open sequence with the least space that fits.
"""

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskfeeds.llm.tables import written
from riskfeeds.llm.tokens import encoder, largest_id

#: Steps of the least-squares fit.
STEPS = 200
#: Pieces that one task ranks at a time, about.
GROUP_ROWS = 50_000


def exact_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill ``size`` with one to three of ``lengths`` (rising): rows of three
    lengths, 0 for none."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    found = [np.array([[size, 0, 0]])[: int(present[size])]]
    pairs = lengths[lengths * 2 <= size]
    pairs = pairs[present[size - pairs]]
    found.append(np.column_stack([pairs, size - pairs, np.zeros_like(pairs)]))
    for first in lengths[lengths * 3 <= size]:
        second = lengths[(lengths >= first) & (lengths * 2 <= size - first)]
        second = second[present[size - first - second]]
        found.append(np.column_stack([np.full_like(second, first), second, size - first - second]))
    return np.concatenate(found)


def fit_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative repeat counts whose use of each length is nearest to ``counts``, by
    accelerated projected gradient steps scaled for each pattern."""
    used = patterns > 0
    weight = np.bincount(patterns[used], minlength=len(counts)) * 3.0
    scale = 1 / np.maximum((weight[patterns] * used).sum(1), 1)
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        use = sum(np.bincount(patterns[:, k], ahead * used[:, k], len(counts)) for k in range(3))
        missing = (counts - use)[patterns] * used
        new = np.maximum(ahead + missing.sum(1) * scale * 3, 0)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of sequences, lengths in each) that together hold ``counts[length]`` pieces of
    every length up to ``size``."""
    left = counts.astype(np.int64).copy()
    plan = []
    patterns = exact_patterns(np.flatnonzero(left), size)
    if len(patterns):
        fitted = fit_counts(patterns, left.astype(float))
        for k in np.argsort(-fitted, kind="stable")[: int((fitted > 0).sum())]:
            pattern = tuple(int(n) for n in patterns[k] if n)
            most = min(left[n] // pattern.count(n) for n in pattern)
            if most and (repeats := min(int(most), max(1, round(fitted[k])))):
                plan.append((repeats, pattern))
                for n in pattern:
                    left[n] -= repeats
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    spaces: list[int] = []

    def keep(space: int, repeats: int, pattern: tuple[int, ...]) -> None:
        if space not in open_:
            insort(spaces, space)
        open_.setdefault(space, []).append((repeats, pattern))

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                each = size // length
                if n >= each:
                    keep(size - each * length, n // each, (length,) * each)
                if n % each:
                    keep(size - n % each * length, 1, (length,) * (n % each))
                break
            space = spaces[at]
            repeats, pattern = open_[space].pop()
            if not open_[space]:
                del open_[space], spaces[at]
            if repeats > n:
                keep(space, repeats - n, pattern)
            taken = min(repeats, n)
            keep(space - length, taken, pattern + (length,))
            n -= taken
    return [own for group in open_.values() for own in group]


def cut_documents(docs: DataFrame, tokenizer: str, size: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, piece, start, length, ids_crc32 and, if asked
    for, the ids. A document is its text's tokens and ``end_id``; only longer ones are cut.
    A null or empty text is ``end_id`` alone. Ids that all fit 16 bits are stored as such: see ``whole_ids``."""
    end = np.array([end_id], "<u4").tobytes()
    short = with_ids and max(end_id, largest_id(tokenizer)) < 1 << 16
    kind = "array<struct<length:bigint,ids_crc32:bigint" + f",ids:array<{'smallint' if short else 'int'}>" * with_ids + ">>"

    @F.arrow_udf(kind)
    def pieces(texts: pa.Array) -> pa.Array:
        # The ids of all texts share one buffer; lists of them would take several times its memory.
        encode = encoder(tokenizer).encode
        ids, lengths, sums, ends = bytearray(), [], [], [0]
        for text in texts:
            coded = encode(text.as_py()) + end
            for at in range(0, len(coded), 4 * size):
                part = coded[at : at + 4 * size]
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
            ends.append(len(lengths))
            if with_ids:
                ids += np.frombuffer(coded, "<u4").astype("<u2").tobytes() if short else coded
        columns = {"length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
        if with_ids:
            flat = pa.Array.from_buffers(pa.int16() if short else pa.int32(), sum(lengths), [None, pa.py_buffer(ids)])
            columns["ids"] = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), flat)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(columns.values()), list(columns)))

    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", F.posexplode(pieces("text")).alias("piece", "own"))
    return cut.select("doc_id", "piece", (F.col("piece").cast("bigint") * size).alias("start"), "own.*")


def whole_ids(ids: Column, kind: T.ArrayType) -> Column:
    """Ids of ``cut_documents``, stored as ``kind``, as integers. Those of 16 bits are unsigned."""
    return F.transform(ids, lambda one: one.cast("int").bitwiseAND(0xFFFF)) if kind.elementType == T.ShortType() else ids


def pack_documents(docs: DataFrame, tokenizer: str, folder: str, size: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes: the columns of ``cut_documents`` and
    sequence_id and offset, the piece's sequence and its place there.

    Documents of one length are interchangeable: they are numbered, and the plan says
    where the first, second and further ones go. Numbers come from counts in groups of
    pieces, so a length that many documents share is ranked by many tasks. Repeated rows
    are packed as often as they occur; an empty table gives no rows. ``folder`` is a new
    folder for the table of pieces.
    """
    placed = _placed(docs, tokenizer, folder, size, end_id, with_ids)
    return placed.withColumn("ids", whole_ids(F.col("ids"), placed.schema["ids"].dataType)) if with_ids else placed


def _placed(docs: DataFrame, tokenizer: str, folder: str, size: int, end_id: int, with_ids: bool) -> DataFrame:
    pieces = written(cut_documents(docs, tokenizer, size, end_id, with_ids), os.path.join(folder, "pieces"))
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most a row for each length
        counts[row.length] = row["count"]
    slots, first = [], 0
    for repeats, pattern in plan_sequences(counts, size):
        offset = 0
        for length in pattern:
            slots.append((length, repeats, first, offset))
            offset += length
        first += repeats
    slots.sort()
    length, repeats, sequence, offset = np.array(slots or [(0, 0, 0, 0)], np.int64).T
    # A slot takes the pieces of its length whose numbers start at rank; by_rank orders slots by both.
    total = np.cumsum(repeats) - repeats
    rank = total - total[np.searchsorted(length, length)]
    most = int(counts.sum()) + 1
    by_rank = length * most + rank

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        wanted = lengths.to_numpy(zero_copy_only=False) * most + ranks.to_numpy(zero_copy_only=False)
        slot = np.searchsorted(by_rank, wanted, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[slot] + wanted - by_rank[slot]), pa.array(offset[slot])], ["sequence_id", "offset"])

    groups = max(64, int(counts.sum()) // GROUP_ROWS)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = grouped.groupBy("length", "part").count().withColumn(
        "before", F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = grouped.withColumn("own", own).join(before.drop("count"), ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("own") - 1).alias("rank"))
    return ranked.withColumn("to", place("length", "rank")).select(*pieces.columns, "to.sequence_id", "to.offset")


def fill_sequences(docs: DataFrame, tokenizer: str, folder: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids (the tokens), and for each stretch of them its document
    (doc_id, null where the document has none) and where it begins (offset). Every row of ``docs`` is in
    them as often as it occurs. ``folder`` is a new folder for the table of pieces."""
    placed = _placed(docs, tokenizer, folder, size, end_id, with_ids=True)  # short ids, as two shuffles carry them
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    return parts.select("sequence_id", whole_ids(F.flatten("parts.ids"), placed.schema["ids"].dataType).alias("ids"), "parts.doc_id", "parts.offset")
