"""The corpus operators applied to the tables of an input folder.

Each function takes ``(spark, data_dir)`` and returns one row per document (or
per search result) with the figures by which a result can be checked.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (
    byte_bpe,
    exact_duplicates,
    line_duplicates,
    mixing,
    near_duplicates,
    pii,
    quality,
    secrets,
    sharding,
    target_resampling,
    toxicity,
    vector_codes,
    vector_search,
)
from fundlake.llm.tables import held_out, read, training_sample
from fundlake.runtime import materialize_in_batches

PROCESS_KEY = token_hex(32)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier fitted on at most 1,500 labelled texts a class."""
    docs = read(spark, data_dir, "documents")
    sample = training_sample(docs, read(spark, data_dir, "labels"), "quality", {0: 1500, 1: 1500})
    score = quality.quality_score("text", quality.train(sample))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a network fitted on a bounded sample of labelled texts."""
    docs = read(spark, data_dir, "documents")
    sample = training_sample(docs, read(spark, data_dir, "labels"), "toxic", toxicity.SAMPLE)
    score = toxicity.toxicity_score("text", toxicity.train(sample))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return materialize_in_batches(scored).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ in white space only; the smallest id stays."""
    groups = exact_duplicates.duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources weighing 5, 2 and 1 in turn into one and a half times the corpus."""
    mix = mixing.mix_sources(read(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials and high-entropy strings."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    digest = F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again."""
    vocabulary = byte_bpe.default_vocabulary()
    docs = read(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip("text", vocabulary).alias("t"))
    digests = docs.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("t.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("t.content", 256).alias("decoded_sha256"),
    )
    return materialize_in_batches(digests)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word pairs; the smallest id of a group stays."""
    groups = near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=2)
    return groups.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest vectors of every vector whose id is divisible by 50."""
    found = vector_search.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 16 shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_documents(read(spark, data_dir, "documents"), shards=16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in every document by keyed surrogates.

    The key comes from the session setting ``fundlake.pii.key``. Without one,
    a random key is used that ends with this process, so surrogates agree
    within it but cannot be traced back, or matched with those of other runs.
    """
    key = spark.conf.get("fundlake.pii.key", None) or PROCESS_KEY
    docs = read(spark, data_dir, "documents").select("doc_id", pii.replace_pii("text", key).alias("r"))
    return docs.select("doc_id", "r.text", "r.n_replaced")


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the 5% of the documents that look most like the benchmark texts."""
    return target_resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def vector_byte_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every vector to four bytes, with the error that this makes."""
    coded, books = vector_codes.compress(read(spark, data_dir, "embeddings"))
    return coded.withColumn("codebooks_sha256", F.lit(vector_codes.codebooks_digest(books)))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in five or more documents from all but one of them."""
    kept = line_duplicates.drop_repeated_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
