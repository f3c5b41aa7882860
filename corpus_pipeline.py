"""Corpus preparation: drop toxic texts, near duplicates and benchmark leaks, mask live
secrets, and encode what is left.

Each stage takes the session, the documents its predecessor kept and the folder of the
side tables, and returns the documents it keeps; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm import decontaminate, queries, secrets, simhash, toxicity
from wellplan.llm.byte_bpe import read_ranks, shared_coder
from wellplan.llm.frames import texts_struct, unused_name
from wellplan.runtime import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir, docs), threshold=queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets that are not copied examples by a placeholder."""
    return secrets.mask_owned(docs, text="text", owner="source", repository="lang")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document beside its other columns, without the text."""
    shared = shared_coder(spark, read_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")))

    def scanner():
        coder = shared.value
        return lambda texts: zip(coder.encode_all(texts))

    ids = texts_struct(scanner, T.StructType().add("ids", T.ArrayType(T.IntegerType())))(F.col("text"))["ids"]
    name = unused_name(docs, "token_ids")
    encoded = docs.withColumn(name, ids).drop("text")
    return encoded.withColumn(unused_name(docs, "n_tokens"), F.size(name))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to shared scratch before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
