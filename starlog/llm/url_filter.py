"""Allow and block lists for URLs, and a learned verdict where no list decides.

A rule names a host and the start of a path.  The URLs that rules decide are the labelled
examples from which gradient-boosted trees learn; they see a URL only by lexical features, so
the model also judges hosts that no rule has heard of.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.llm.tables import corpus_table, written

# (verdict, host, start of the path)
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"),
         ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
# The trees learn from at most so many labelled URLs, those of the smallest hashes.
TRAINING_URLS = 50_000
TREES, DEPTH = 20, 4
# The share of blocked URLs of a suffix is drawn towards that of all as if by so many URLs.
PRIOR_URLS = 20.0
FEATURES = ["url_length", "path_depth", "digit_ratio", "entropy", "parameters", "host_labels",
            "suffix_blocked", "suffix_urls"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its verdict and its text, or null.

    A rule fits its host and all subdomains.  The rules become part of the plan, so this is
    for up to some hundreds of them.  Of two equally long ones, that of the longer host wins.
    """
    longest = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    fits = [F.when(((host == name) | F.endswith(host, F.lit(f".{name}")))
                   & F.startswith(path, F.lit(start)),
                   F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("text")))
            for verdict, name, start in longest]
    none = F.lit(None).cast("struct<verdict:string,text:string>")
    return F.coalesce(*fits, none)


def lexical_features(df: DataFrame, url: str = "url") -> DataFrame:
    """Add the features that a URL has by itself, and ``suffix``, the last two labels of its host.

    A null URL counts as an empty one.
    """
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_and_path(F.col(url))
    length = F.greatest(F.length(text), F.lit(1))
    query = F.regexp_extract(text, r"(?s)^[^?#]*\?([^#]*)", 1)

    def part(letter: Column) -> Column:
        count = F.length(text) - F.length(F.replace(text, letter, F.lit("")))
        return count * F.log(count.cast("double"))

    letters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)))
    return df.withColumns({
        "url_length": F.length(text).cast("double"),
        "path_depth": F.size(F.regexp_extract_all(path, F.lit("[^/]+"), F.lit(0))).cast("double"),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / length,
        "entropy": F.log(length.cast("double"))
        - F.aggregate(letters, F.lit(0.0), lambda total, x: total + part(x)) / length,
        "parameters": F.size(F.regexp_extract_all(query, F.lit("[^&]+"), F.lit(0))).cast("double"),
        "host_labels": F.size(F.regexp_extract_all(host, F.lit("[^.]+"), F.lit(0))).cast("double"),
        "suffix": F.substring_index(host, ".", -2)})


@dataclass
class UrlModel:
    """Trees, and what is known of host suffixes; without trees every URL is allowed."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None
    blocked: float


def _assembled(df: DataFrame, suffixes: DataFrame, blocked: float) -> DataFrame:
    """Join the suffix statistics to URLs with features, and pack all features in a vector."""
    df = df.join(suffixes, "suffix", "left").fillna({"suffix_blocked": blocked, "suffix_urls": 0.0})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def learn_urls(labelled: DataFrame) -> UrlModel:
    """Learn from the columns ``url`` and ``blocked`` (boolean); rows with a null are left out.

    Suffix statistics cover all rows, the trees learn from at most TRAINING_URLS.  Blocked and
    allowed examples weigh the same in total, so that an unfamiliar URL is not blocked only
    because most examples are.
    """
    labelled = lexical_features(labelled.select("url", "blocked").dropna())
    label = F.col("blocked").cast("double")
    counts = labelled.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("bad"))
    counts = written(counts, "url-suffixes")
    total = counts.agg(F.sum("n"), F.sum("bad")).first()
    if not total[0]:
        return UrlModel(None, None, 0.0)
    blocked = total[1] / total[0]
    suffixes = counts.select(
        "suffix", ((F.col("bad") + blocked * PRIOR_URLS) / (F.col("n") + PRIOR_URLS))
        .alias("suffix_blocked"), F.log1p("n").alias("suffix_urls"))
    weight = F.when(F.col("blocked"), 0.5 / max(blocked, 1e-9)).otherwise(0.5 / max(1 - blocked, 1e-9))
    sample = labelled.withColumns({"label": label, "weight": weight}).orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
    sample = _assembled(sample, suffixes, blocked).select("features", "label", "weight")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="weight").fit(
        written(sample, "url-examples"))
    return UrlModel(trees, suffixes, blocked)


def judge_urls(df: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               model: UrlModel | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the text of the deciding one, or null), ``score`` (how
    likely the model finds the URL to be blocked) and ``verdict`` to the column ``url``.

    Without a model, one is learned from the URLs that the rules decide.  Null URLs, and those
    without ``://``, have an empty host and path, and the model judges them too.  Columns of
    the added names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    # Other columns travel in a struct, where their names cannot clash with features.
    ruled = df.select(F.struct(*df.columns).alias("row"), "url", host.alias("host"),
                      path.alias("path"))
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        model = learn_urls(ruled.select("url", (F.col("rule.verdict") == "block").alias("blocked")))
    if model.trees is None:
        scored = ruled.withColumn("score", F.lit(0.0))
    else:
        scored = model.trees.transform(_assembled(
            lexical_features(ruled), model.suffixes, model.blocked)).withColumn(
                "score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "verdict", "score")]
    return scored.select(*(F.col("row")[c].alias(c) for c in kept), "host", "path",
                         F.col("rule.text").alias("rule"),
                         F.coalesce("rule.verdict", learned).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by RULES, and by what the trees learn from them."""
    pages = corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).drop("url")
