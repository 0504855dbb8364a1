"""Secrets in texts, told apart from published examples by who has them.

Patterns find candidates. A credential that many owners hold in many repositories was copied
from documentation; one that a single owner holds looks live. Only SQL functions are used.
"""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm.tables import written

#: Kinds of secrets that are always reported: pattern, group that holds the value, fewest characters of it.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Long words with a digit, reported only where they belong to one owner. Tried at the start of words only.
OPAQUE = (r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+", 0, 20)
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Matches with their places in code points. Splitting at the pattern gives the gaps
    between matches, and the lengths of gaps and matches add up to the places."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern), F.char_length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state, own):
        begin = state["at"] + own["gap"]
        end = begin + F.coalesce(F.char_length(own["all"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.sha2(own["value"], 256).alias("value"))
        wanted = F.char_length(own["value"]) >= least
        return F.struct(end.alias("at"), F.when(wanted, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(found, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """For each row: doc_id, a hash that with doc_id tells rows apart, owner, repository, ``base``
    (spans of ``KINDS``) and ``opaque`` (spans of ``OPAQUE`` that hold a letter and
    touch no base span). Values are kept as SHA-256 only."""
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*(_spans(F.col("text"), k, *kind) for k, kind in enumerate(KINDS.values()))))
    found = docs.select("doc_id", text.alias("text"), F.col(owner).alias("owner"), F.col(repository).alias("repository")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "owner", "repository", base.alias("base"),
        _spans(F.col("text"), len(KINDS), *OPAQUE).alias("opaque"), "text",
    )
    def own(span):
        word = F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"])
        apart = ~F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return word.rlike("[A-Za-z]") & apart
    return found.withColumn("opaque", F.filter("opaque", own)).drop("text")


def published(found: DataFrame, owners: int, repositories: int) -> DataFrame:
    """Hashes of values that at least so many owners hold in at least so many repositories."""
    held = found.select("owner", "repository", F.explode(F.concat("base", "opaque")).alias("span"))
    held = held.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
    counts = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("repositories"))
    return counts.filter((F.col("owners") >= owners) & (F.col("repositories") >= repositories)).select("value")


def find_secrets(
    docs: DataFrame, folder: str, owner: str = "source", repository: str = "doc_id", owners: int = 3, repositories: int = 5
) -> DataFrame:
    """For each row of ``docs``: doc_id, text_hash, ``base`` and ``live``, arrays of spans (start,
    kind, end, value), places in code points.

    ``base`` has every match of ``KINDS``. ``live`` has the matches, those of ``OPAQUE`` included,
    whose value isn't published: fewer than ``owners`` owners or ``repositories`` repositories
    hold it. Null texts have no spans. A row without owner counts as held by one unnamed
    owner. Repeated rows count once and each get the same spans. ``folder`` is a new folder
    for the table of candidates.
    """
    found = written(candidates(docs, owner, repository), os.path.join(folder, "candidates"))
    spans = found.select("doc_id", "text_hash", F.explode(F.concat("base", "opaque")).alias("span")).distinct()
    live = spans.withColumn("value", F.col("span.value")).join(published(found, owners, repositories), "value", "left_anti")
    live = live.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list("span")).alias("live"))
    live = live.withColumnsRenamed({"doc_id": "live_id", "text_hash": "live_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("live_id")) & (F.col("text_hash") == F.col("live_hash"))
    return found.join(live, same, "left").select(
        "doc_id", "text_hash", "base", F.coalesce("live", F.array().cast(f"array<{SPAN}>")).alias("live")
    )


def label_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    kinds = F.array(*map(F.lit, [*KINDS, "opaque"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, folder: str, mark: str = "[secret]", **rules) -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``mark``; published examples and
    all other text stay. Overlapping spans become one mark. Columns and rows stay as they
    are; texts without a candidate never take part in a join."""
    suspect = F.lit(False)
    for pattern, _, _ in [*KINDS.values(), OPAQUE]:
        suspect = suspect | F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    live = find_secrets(docs.filter(suspect), folder, **rules).filter(F.size("live") > 0)
    live = live.select(F.struct("doc_id", "text_hash").alias("__row"), F.col("live").alias("__live")).distinct()
    keyed = docs.filter(suspect).withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    joined = keyed.join(live, F.col("__key").eqNullSafe(F.col("__row")), "left")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state, span):
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.char_length("text")))
    clean = F.when(F.col("__live").isNull(), F.col("text")).otherwise(F.aggregate("__live", start, step, rest))
    return docs.filter(~suspect).unionByName(joined.withColumn("text", clean).select(*docs.columns))
