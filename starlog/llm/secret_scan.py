"""Find credentials in every version of every file, scanning each content only once.

A text is addressed by the SHA-256 digest of its content.  A ledger on shared storage
remembers which (content, rule version) pairs were scanned and what was found, so a run
scans only contents or rule versions that are new, and copies of a file cost nothing.
Findings are then joined back to every path that holds the content.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table
from starlog.session import work_root
from starlog.storage import committed_attempts, write_attempt


class Rule(NamedTuple):
    """A kind of secret.  ``least`` is the fewest characters of ``part`` of the match."""

    kind: str
    pattern: str
    part: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with the rule, so that a changed rule is scanned anew."""
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


ASSIGNED = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
            r"([A-Za-z0-9+/_.=-]+)")
# Where two spans begin at the same character, they are listed in this order.
RULES = (
    Rule("assign", ASSIGNED, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Equal to all runs of hexadecimal digits less the short ones, which are legion.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _spans(text: Column, found: Column, rule: Rule) -> Column:
    """Code point spans of the matches ``found``: their lengths and those of the gaps add up."""
    gaps = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["hit"])
        part = F.regexp_extract(pair["hit"], rule.pattern, rule.part) if rule.part \
            else pair["hit"]
        span = F.array(F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"),
                                end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            F.char_length(part) >= rule.least, F.concat(state["spans"], span))
            .otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"),
                         found.alias("hit"))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def scan(df: DataFrame, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Replace the text by ``spans``: leftmost, non-overlapping matches of the rules whose
    versions are in the column ``rules``."""
    asked = [F.array_contains("rules", r.version) for r in rules]
    found = df.select("*", *[F.when(due, F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)))
                             .alias(f"_found{i}") for i, (r, due) in enumerate(zip(rules, asked))])
    none = F.array().cast(SPANS)
    spans = [F.when(F.size(f"_found{i}") > 0, _spans(F.col(text), F.col(f"_found{i}"), r))
             .otherwise(none) for i, r in enumerate(rules)]
    return found.select(*[c for c in df.columns if c != text], F.concat(*spans).alias("spans"))


def _ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Everything scanned so far: per content, the rule versions scanned and their spans."""
    schema = f"blob string, rules array<string>, spans {SPANS}"
    parts = committed_attempts(spark, ledger_dir)
    return spark.read.schema(schema).parquet(*parts) if parts \
        else spark.createDataFrame([], schema)


def find_secrets(df: DataFrame, text: str, ledger_dir: str,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans`` to every row of ``df``, scanning only what the ledger lacks.

    A null text counts as empty.  A column named ``spans`` is replaced.
    """
    spark = df.sparkSession
    df = df.drop("spans").withColumn("_blob", F.sha2(F.coalesce(text, F.lit("")), 256))
    current = F.array(*[F.lit(r.version) for r in rules])
    fresh = df.select("_blob", F.coalesce(text, F.lit("")).alias("_text"), current.alias("rules"))
    if committed_attempts(spark, ledger_dir):
        done = (_ledger(spark, ledger_dir).select("blob", F.explode("rules").alias("rule"))
                .groupBy("blob").agg(F.collect_set("rule").alias("_done")))
        fresh = fresh.join(done, F.col("_blob") == F.col("blob"), "left").select(
            "_blob", "_text", F.array_except("rules", F.coalesce("_done", F.array()))
            .alias("rules")).where(F.size("rules") > 0)
    write_attempt(scan(fresh.dropDuplicates(["_blob"]), "_text", rules)
                  .withColumnRenamed("_blob", "blob"), ledger_dir)
    order = F.array(*[F.lit(r.kind) for r in rules])
    # Old versions of a rule stay in the ledger; their spans are left out by the version,
    # which starts with the span's kind.
    hits = (_ledger(spark, ledger_dir).where(F.size("spans") > 0)
            .select(F.col("blob").alias("_blob"), F.array_intersect("rules", current).alias("_now"),
                    F.explode("spans").alias("_span"))
            .where(F.exists("_now", lambda v: v.startswith(
                F.concat(F.col("_span.kind"), F.lit("-"))))))
    # Two runs at the same time may scan a content twice; the set has its spans once.
    hits = hits.groupBy("_blob").agg(F.collect_set(F.struct(
        F.col("_span.start").alias("start"),
        F.array_position(order, F.col("_span.kind")).alias("rank"),
        F.col("_span.kind").alias("kind"), F.col("_span.end").alias("end"))).alias("_spans"))
    spans = F.transform(F.array_sort(F.coalesce("_spans", F.array())), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return df.join(hits, "_blob", "left").withColumn("spans", spans).drop("_blob", "_spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; the corpus folder keeps its own ledger between runs."""
    place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, "text", f"{work_root(spark)}/starlog/secret-ledger-{place}")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
