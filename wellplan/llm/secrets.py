"""Secrets in texts, told apart from copied examples by who else has them.

Pattern matches alone cannot tell a live credential from the sample key of a tutorial.
The corpus can: a sample is copied into the repositories of many owners, a live credential
stays with one.  Every candidate is reduced to a hash, the hashes are counted by distinct
owners and repositories over the whole corpus, and each document gets the verdicts back.
Only hashes leave the text, never the credentials themselves.
"""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm.frames import cut, text_struct, unused_name

KINDS = ("assign", "access", "hex", "jwt", "private_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
CUES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Each part is read once: a token starts where its run of characters does and gives nothing back.
JWT = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END")

EXAMPLE_OWNERS = 3
LIVE_DISTINCT_CHARACTERS = 8


def secret_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of every match, by start, then kind as in ``KINDS``."""
    found = []
    lower = text.lower()
    if any(cue in lower for cue in CUES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    found += [("jwt", *m.span(), m[0]) for m in JWT.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [("private_key", *m.span(), m[1]) for m in PRIVATE_KEY.finditer(text)]
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return found


def _looks_random(value: str) -> bool:
    return len(set(value)) >= LIVE_DISTINCT_CHARACTERS and any("0" <= c <= "9" for c in value)


def _scanner():
    def scan(text: str) -> tuple:
        return (
            [
                {
                    "kind": kind,
                    "start": start,
                    "end": end,
                    "hash": sha256(value.encode("utf-8", "replace")).hexdigest()[:32],
                    "random": _looks_random(value),
                }
                for kind, start, end, value in secret_candidates(text)
            ],
        )

    return scan


CANDIDATE = (
    T.StructType()
    .add("kind", "string")
    .add("start", "integer")
    .add("end", "integer")
    .add("hash", "string")
    .add("random", "boolean")
)
_spans = text_struct(_scanner, T.StructType().add("spans", T.ArrayType(CANDIDATE)), once=True)


def secret_spans(text: Column) -> Column:
    """Array of candidates with their value's hash; positions are code points, end exclusive."""
    return _spans(text)["spans"]


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories per candidate hash.

    Takes ``hash``, ``owner`` and ``repository`` columns.  Rows are first reduced to one per
    hash, owner and repository, so an example copied into a third of the corpus is combined
    inside the tasks before it is shuffled.  A null owner or repository counts as one more.
    """
    once = candidates.groupBy("hash", "owner", "repository").agg(F.count(F.lit(1)).alias("uses"))
    per_owner = once.groupBy("hash", "owner").agg(
        F.count(F.lit(1)).alias("repositories"), F.sum("uses").alias("uses")
    )
    return per_owner.groupBy("hash").agg(
        F.count(F.lit(1)).alias("owners"),
        F.sum("repositories").alias("repositories"),
        F.sum("uses").alias("uses"),
    )


def judge(spans: DataFrame, key: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Verdict on each distinct secret of a document.

    Takes one row per document with ``key``, ``owner``, ``repository`` and ``spans``; returns
    ``key``, ``hash`` and ``verdict``: ``example`` when at least ``example_owners`` owners
    share the value, ``live`` when fewer do and it looks random, else ``weak``.
    """
    each = spans.select(key, "owner", "repository", F.explode("spans").alias("s")).select(
        key, "owner", "repository", F.col("s.hash").alias("hash"), F.col("s.random").alias("random")
    )
    known = ownership(each)
    verdict = (
        F.when(F.col("owners") >= example_owners, "example")
        .when(F.col("random"), "live")
        .otherwise("weak")
    )
    return each.select(key, "hash", "random").distinct().join(known, "hash").select(
        key, "hash", verdict.alias("verdict")
    )


def redact(text: str, spans: list[tuple[int, int]], placeholder: str = "[secret]") -> str:
    """``text`` with every span replaced; overlapping spans become one placeholder."""
    pieces, upto = [], 0
    for start, end in spans:
        if start >= upto:
            pieces += [text[upto:start], placeholder]
        upto = max(upto, end)
    return "".join([*pieces, text[upto:]])


@F.pandas_udf(T.StringType())
def _redacted(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([redact(t, list(zip(s, e))) for t, s, e in zip(texts, starts, ends)], dtype=object)


def mask_owned(docs: DataFrame, text: str, owner: str, repository: str) -> DataFrame:
    """``docs`` with every secret masked that is not a widely copied example.

    All rows and columns stay.  A text's spans stay with its own row, so keys play no part:
    they may be null or repeat.  A column ``n_chars`` is kept in step with the new text.  Only
    texts that hold a secret are written aside and shuffled.
    """
    row, spans = unused_name(docs, "secret_row"), unused_name(docs, "secret_spans")
    marked = docs.withColumn(spans, secret_spans(F.col(text)))
    holding = cut(marked.where(F.size(spans) > 0).withColumn(row, F.monotonically_increasing_id()))
    listed = holding.select(
        F.col(row).alias("row"),
        F.col(owner).alias("owner"),
        F.concat_ws("/", owner, repository).alias("repository"),
        F.col(spans).alias("spans"),
    )
    examples = judge(listed, "row").where(F.col("verdict") == "example")
    known = unused_name(docs, "example_hashes")
    examples = examples.groupBy(F.col("row").alias(row)).agg(F.collect_set("hash").alias(known))
    owned = F.filter(spans, lambda s: ~F.coalesce(F.array_contains(F.col(known), s["hash"]), F.lit(False)))
    joined = holding.join(examples, row, "left").withColumn(spans, owned)
    masked = joined.withColumn(text, _redacted(F.col(text), F.col(spans)["start"], F.col(spans)["end"]))
    if "n_chars" in docs.columns:
        changed = F.length(text).cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.size(spans) > 0, changed).otherwise(F.col("n_chars")))
    return marked.where(F.size(spans) == 0).select(*docs.columns).union(masked.select(*docs.columns))
