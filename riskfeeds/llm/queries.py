"""The text jobs over a folder of tables, each with its production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import workspace
from riskfeeds.llm import (
    edit_windows, host_trust, learned_partitions, pattern_packing, pu_quality, secret_ownership, simhash_pivots, tables,
    tensored_minhash, token_files, tokens, virtual_slots,
)

HOST_RULES = [
    host_trust.Rule("net", "/", allow=False),
    host_trust.Rule("example.net", "/en/", allow=True),
    host_trust.Rule("example.com", "/de/", allow=False),
    host_trust.Rule("org", "/fr/", allow=True),
]
SHARDS = 16
#: Remainder of crc32(doc_id) by three that keeps a document's labels out of training.
HELD_OUT = 1


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page: by rule, else by its host's trust."""
    return host_trust.judge_pages(tables.read(spark, root, "pages"), HOST_RULES, workspace.new_folder(spark, "host_trust"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = tables.read(spark, root, "embeddings")
    return learned_partitions.search(vectors, vectors.filter("vec_id % 50 = 0"), workspace.new_folder(spark, "neighbours"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The sequence and place of every document's tokens."""
    docs = tables.read(spark, root, "documents")
    return pattern_packing.pack_documents(docs, tokens.default_tokenizer(), workspace.new_folder(spark, "packing"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    found = simhash_pivots.duplicate_groups(tables.read(spark, root, "documents"), workspace.new_folder(spark, "simhash"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of those that share at least 80 % of their pairs of words."""
    docs = tables.read(spark, root, "documents")
    return tensored_minhash.duplicate_groups(docs, workspace.new_folder(spark, "minhash"), words=2)


def tokens_on_disk(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files, and describes each from the files."""
    folder = workspace.new_folder(spark, "token_files")
    token_files.write_token_files(tables.read(spark, root, "documents"), folder, tokens.default_tokenizer(), end_id=1)
    return token_files.describe_token_files(spark, folder)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages that documents hold, with their places."""
    return edit_windows.find_leaks(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document; shards have near equal bytes."""
    placed = virtual_slots.assign_shards(tables.read(spark, root, "documents"), SHARDS, workspace.new_folder(spark, "shards"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the fixed kinds, and all spans with those of
    long words that only one owner has."""
    found = secret_ownership.find_secrets(tables.read(spark, root, "documents"), workspace.new_folder(spark, "secrets"))
    kinds = [*secret_ownership.KINDS]
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kinds.index(kind))).cast("bigint").alias(f"n_{kind}")
    label = secret_ownership.label_spans
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(label(F.col("base")), 256).alias("base_sha256"),
        label(F.array_sort(F.array_union("base", "live"))).alias("spans"), F.size("live").alias("n_live"),
    )


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(F.crc32(F.col("doc_id").cast("string")) % 3 != HELD_OUT)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, from labels of two thirds of them."""
    docs = tables.read(spark, root, "documents")
    model = pu_quality.train(docs, _training_labels(tables.read(spark, root, "labels")))
    return docs.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == HELD_OUT).alias("held_out"),
        pu_quality.quality(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
