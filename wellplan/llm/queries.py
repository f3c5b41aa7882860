"""Ready-made corpus queries: each takes a session and the folder of the tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm import (
    decontaminate,
    main_text,
    pii,
    ranked_search,
    repetition,
    resampling,
    secrets,
    simhash,
    toxicity,
    vector_links,
)
from wellplan.llm.byte_bpe import read_ranks, shared_coder
from wellplan.llm.frames import cut, text_struct, texts_struct
from wellplan.llm.unigram import UnigramCounter, read_pieces

TOXIC_FROM = 0.7


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _span_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(kinds: tuple[str, ...]) -> list[Column]:
    """A count per kind, the digest of these kinds' spans, and all spans as text."""
    found = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    listed = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return [*counts, F.sha2(_span_text(listed), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans")]


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document, and how many are live, copied examples or weak."""
    found = cut(
        _table(spark, tables, "documents").select(
            "doc_id",
            F.col("source").alias("owner"),
            F.concat_ws("/", "source", "lang").alias("repository"),
            secrets.secret_spans(F.col("text")).alias("spans"),
        )
    )
    verdicts = (
        secrets.judge(found)
        .groupBy("doc_id")
        .agg(*(F.count_if(F.col("verdict") == v).alias(f"n_{v}") for v in ("live", "example", "weak")))
    )
    return found.join(verdicts, "doc_id", "left").select(
        "doc_id",
        *_span_columns(("assign", "access", "hex")),
        *(F.coalesce(f"n_{v}", F.lit(0)).alias(f"n_{v}") for v in ("live", "example", "weak")),
    )


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings at a cosine of 0.9, and which one of each group to keep."""
    linked = vector_links.linked_vectors(_table(spark, tables, "embeddings"), "vec_id", "embedding", 0.9)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, tables, "documents"), words=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _in_fold(key: str) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, tables: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Model trained on the labelled documents outside the held-out fold."""
    labels = _table(spark, tables, "labels").select("doc_id", "toxic").where(~_in_fold("doc_id"))
    return toxicity.train_on(docs, labels, "doc_id", "text", "toxic")


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fold."""
    docs = _table(spark, tables, "documents")
    model = toxicity_model(spark, tables, docs)
    return docs.select(
        "doc_id", _in_fold("doc_id").alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    text = main_text.extract_main_text(F.col("html")).alias("text")
    pages = _table(spark, tables, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def find_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    shared = shared_coder(spark, read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))

    def scanner():
        coder = shared.value
        names = {rank: str(rank) for rank in coder.tokens}

        def scan(texts: Iterable[str]) -> Iterator[tuple]:
            for ids in coder.encode_all(texts):
                listed = ",".join(map(names.__getitem__, ids)).encode()
                yield len(ids), sha256(listed).hexdigest(), sha256(coder.decode(ids)).hexdigest()

        return scan

    schema = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    encoded = texts_struct(scanner, schema)(F.col("text"))
    return _table(spark, tables, "documents").select("doc_id", encoded.alias("e")).select("doc_id", "e.*")


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Unigram token count of every document, with the score of its best segmentation."""
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    schema = T.StructType().add("score", "double").add("n_tokens", "long")
    counted = text_struct(lambda: UnigramCounter(pieces).count, schema)(F.col("text"))
    return _table(spark, tables, "documents").select("doc_id", counted.alias("c")).select("doc_id", "c.n_tokens", "c.score")


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document."""
    spans = pii.personal_data_spans(F.col("text")).alias("spans")
    found = _table(spark, tables, "documents").select("doc_id", spans)
    return found.select("doc_id", *_span_columns(("email", "ip", "card", "phone")))


def search_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    found = ranked_search.best_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def judge_repetition(spark: SparkSession, tables: str) -> DataFrame:
    """How much every document repeats itself, and whether it passes the quality rules.

    Documents under 50 words, or with over half their words in repeated runs of three, fail
    the base rules; ``kept`` also asks for the published limits on longer repeats.
    """
    measured = _table(spark, tables, "documents").select("doc_id", repetition.repetition(F.col("text")).alias("m"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.withColumn("repetitive", repetition.repeats_too_much(F.col("m")))
        .select("doc_id", "m.*", "repetitive")
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~F.col("repetitive")).alias("kept"), "dup_line_chars", "dup_run_chars",
        )
    )


def draw_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    drawn = resampling.resample(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return drawn.withColumnRenamed("doc", "doc_id")
