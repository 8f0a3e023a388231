"""Finding passwords, keys and other secrets in texts.

Three patterns find what announces itself: values assigned to a telling name,
access keys and long hexadecimal strings.  Other long strings are candidates.
A window slides over each; the Shannon entropy inside it follows from how often
the character that enters, and the one that leaves, occur there.  A candidate
counts as a secret when some window exceeds the limit of its character class,
unless an allow-list knows it as harmless.

Everything is Spark's own string and array functions; rows stay where they are.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A pattern, and how long one of its groups must be."""
    name: str
    pattern: str
    group: int
    least: int


# A run of characters is matched whole, so a least length inside the pattern finds the same runs as one tested later.
KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Kind("access", r"AKIA[A-Z0-9]{14,}+", 0, 18),
    Kind("hex", r"[0-9a-f]{16,}+", 0, 16),
)
CANDIDATE = Kind("entropy", r"[A-Za-z0-9+/=_-]{20,}+", 0, 20)
WINDOW = 20
#: Character classes, the narrowest first, and the entropy in bits a character that random strings of the class exceed.
CLASSES = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.6), (r"", 3.8))
#: Harmless strings: numbers, words joined by signs, UUIDs, and what documentation uses as a placeholder.
ALLOWED = (
    r"^[0-9=+/_-]+$",
    r"^(?!.*[0-9])(?!.*[A-Za-z][A-Z])",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|0123456789|abcdefghij",
)
#: n * log2(n) in millionths, for every count a window can hold; whole numbers add up without drift.
WEIGHTS = [round(1e6 * n * math.log2(n)) if n else 0 for n in range(WINDOW + 1)]
SPAN = "array<struct<start: int, kind: int, end: int, found: string>>"


def _spans(text: Column, kind: Kind, number: int) -> Column:
    """All matches of a kind, the leftmost first and none overlapping, placed
    by adding up the lengths of the matches and of what lies between them."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), found.alias("found"), tested.alias("tested"))

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), part["found"].alias("found"))
        good = F.length(part["tested"]) >= kind.least  # null after the last match
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
                        .alias("spans"))
    none = F.array().cast(SPAN)
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])
    return F.when(text.rlike(kind.pattern), placed).otherwise(none)


def highest_entropy(string: Column) -> Column:
    """The greatest Shannon entropy, in bits a character, of any ``WINDOW``
    consecutive characters of ``string``; 0 when it is shorter."""
    weights = F.array(*map(F.lit, WEIGHTS))

    def count(char: Column, window: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def slide(done: Column, char: Column) -> Column:
        full = F.length(done["window"]) == WINDOW
        leaving = F.substring(done["window"], 1, 1)
        held = count(leaving, done["window"])
        left = F.when(full, done["sum"] - F.get(weights, held) + F.get(weights, held - 1)).otherwise(done["sum"])
        rest = F.when(full, F.substring(done["window"], 2, WINDOW)).otherwise(done["window"])
        held = count(char, rest)
        total = left + F.get(weights, held + 1) - F.get(weights, held)
        least = F.when(F.length(rest) == WINDOW - 1, F.least(done["least"], total)).otherwise(done["least"])
        return F.struct(F.concat(rest, char).alias("window"), total.alias("sum"), least.alias("least"))
    highest = F.lit(round(1e6 * WINDOW * math.log2(WINDOW)))  # of one character alone, whose entropy is 0
    start = F.struct(F.lit("").alias("window"), F.lit(0).alias("sum"), highest.alias("least"))
    return F.aggregate(F.split(string, ""), start, slide, lambda done: (highest - done["least"]) / (1e6 * WINDOW))


def _secret(string: Column, allowed: tuple[str, ...]) -> Column:
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | string.rlike(pattern)
    return F.when(harmless, False).otherwise(highest_entropy(string) >= limit)


def secret_spans(texts: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``texts`` with ``secrets``, where secrets lie in its column ``text``.

    Each has ``start`` and ``end`` (characters, counted from 0; the end is
    exclusive), ``kind`` (0 assign, 1 access, 2 hex, 3 entropy) and ``found``,
    in order of start and kind.  Matches of one kind don't overlap; those of the
    last are left out where another kind lies.  ``allowed`` are patterns of
    strings that high entropy doesn't make secret; they spare no other kind.

    Null and empty texts have no secrets.  Repeated rows stay, and all other
    columns but ``secrets`` are kept as they are.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[_spans(text, kind, i) for i, kind in enumerate(KINDS)])
    candidates = _spans(text, CANDIDATE, len(KINDS))
    columns = [c for c in texts.columns if c.lower() != "secrets"]
    found = texts.select(*[F.col(f"`{c}`") for c in columns],
                         F.struct(known.alias("known"), candidates.alias("more")).alias("secrets"))

    def apart(span: Column) -> Column:
        return ~F.exists("secrets.known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    added = F.filter("secrets.more", lambda s: F.when(apart(s), _secret(s["found"], allowed)).otherwise(False))
    return found.withColumn("secrets", F.array_sort(F.concat("secrets.known", added)))


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k.name) for k in (*KINDS, CANDIDATE)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how many secrets of each announced kind it holds, a
    digest of where they lie, and where all secrets lie."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secret_spans(docs.select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < len(KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind.name}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(described(base), 256).alias("base_sha256"),
                        described(F.col("secrets")).alias("spans"))
