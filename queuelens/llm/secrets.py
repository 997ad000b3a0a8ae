"""Secret scans over every version of a text, with a ledger of what has been scanned.

Versions are addressed by the hash of their content.  A ledger remembers which
contents have been scanned under which version of the rules, so a run scans
only the pairs it hasn't seen, and a content once, however many paths hold it.
The findings are then joined back to all paths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.session import path_exists

#: Raise it whenever a rule changes: everything is then scanned anew.
RULES_VERSION = 1
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, texts of which one must occur for the pattern to match, and what a match must fulfil.
RULES = [
    ("assign", ASSIGNMENT, ("=", ":"), lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= 6),
    ("access", r"AKIA[A-Z0-9]+", ("AKIA",), lambda m: F.length(m) >= 20),
    ("hex", r"[0-9a-f]{24,}", ("",), lambda m: F.lit(True)),
    ("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", ("PRIVATE KEY-----",), lambda m: F.lit(True)),
    ("login", r"://[^\s/:@]{1,100}:[^\s/:@]{3,100}@", ("://",), lambda m: F.lit(True)),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", ("eyJ",), lambda m: F.lit(True)),
]
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:int,kind:int,end:int>>"
LEDGER = f"blob string, spans {SPANS}, rules int"


def _spans_of(text: Column, kind: int) -> Column:
    """Spans of one rule's matches: what stands between the matches gives their places."""
    _, pattern, needed, fits = RULES[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)), matches, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
    none = F.lit(None).cast(SPANS)

    def add(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(fits(x["m"]), F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.when(F.size(matches) > 0, F.aggregate(pairs, start, add, lambda seen: seen["spans"])).otherwise(none)
    present = reduce(lambda a, b: a | b, [F.contains(text, F.lit(x)) for x in needed])
    return F.coalesce(F.when(present, found), F.array().cast(SPANS))


def find_secrets(text: Column) -> Column:
    """Spans of secrets in a text: ``start``, ``kind`` (place in RULES) and ``end``, in code points, sorted."""
    return F.array_sort(F.concat(*[_spans_of(text, k) for k in range(len(RULES))]))


def blob(text: Column) -> Column:
    """Address of a content; null counts as empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def update_ledger(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan what the ledger folder doesn't have yet, append it there, and return the ledger for today's rules.

    ``versions`` has a column ``text``; each content is scanned once.
    """
    spark = versions.sparkSession
    contents = versions.select(blob(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION)
        contents = contents.join(seen.select("blob"), "blob", "left_anti")
    fresh = contents.dropDuplicates(["blob"]).select("blob", find_secrets(F.col("text")).alias("spans"), F.lit(RULES_VERSION).alias("rules"))
    fresh.write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"])


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(rule[0]) for rule in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_findings(docs: DataFrame, ledger: str) -> DataFrame:
    """What the ledger, brought up to date, knows about each document.

    Returns one row per input row: ``doc_id``, the number of plain findings
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` (hash of their list) and
    ``spans`` (all findings as ``kind:start:end``, by start).  Null text is empty.
    """
    known = update_ledger(docs.select("text"), ledger).where(F.size("spans") > 0)
    found = docs.select("doc_id", blob(F.col("text")).alias("blob")).join(known.select("blob", "spans"), "blob", "left")
    spans = F.coalesce("spans", F.array().cast(SPANS))
    base = F.filter(spans, lambda s: s["kind"] < len(BASE_KINDS))
    counts = [F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def redact(docs: DataFrame, ledger: str, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; ``n_chars``, if there is one, follows the text.

    All other columns and rows stay as they are.
    """
    known = update_ledger(docs.select("text"), ledger).where(F.size("spans") > 0)
    known = known.select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans"))
    text = F.col("text")

    def cut(done: Column, s: Column) -> Column:
        new = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], new).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("_spans", start, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    found = docs.withColumn("_blob", blob(text)).join(known, "_blob", "left")
    found = found.withColumn("_clean", F.when(F.col("_spans").isNotNull(), clean))
    out = {"text": F.coalesce("_clean", text)}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("_clean").isNull(), F.col("n_chars")).otherwise(F.length("_clean"))
        out["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return found.select(*[out[c].alias(c) if c in out else F.col(c) for c in docs.columns])
