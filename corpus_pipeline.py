"""From raw documents to token ids: filter, deduplicate, mix and tokenise.

``run(spark, data_dir)`` applies the stages of ``STAGES`` to the ``documents``
table. Each stage takes ``(spark, docs, data_dir)`` and works on all documents
that the stage before it kept; results are written as Parquet in between, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import byte_bpe, exact_duplicates, mixing, near_duplicates, toxicity
from fundlake.llm.tables import read, training_sample
from fundlake.runtime import materialize, materialize_in_batches

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents whose most toxic window scores 0.7 or more."""
    sample = training_sample(docs, read(spark, data_dir, "labels"), "toxic", toxicity.SAMPLE)
    score = toxicity.toxicity_score("text", toxicity.train(sample))
    return materialize_in_batches(docs.where(score < TOXIC_FROM))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.drop_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    vocabulary = byte_bpe.default_vocabulary()
    tokens = docs.select("doc_id", "source", "text", byte_bpe.round_trip("text", vocabulary).alias("t"))
    intact = F.col("t.content") == F.coalesce("text", F.lit("")).cast("binary")
    tokens = tokens.select("doc_id", "source", F.size("t.ids").alias("n_tokens"), "t.ids", intact.alias("intact"))
    return materialize_in_batches(tokens)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
