"""Ingestion jobs: text exports, zip dumps and catalogue corrections.

Each job stages what it parsed once (typed rows and quarantined lines together,
partitioned by outcome) so a rerun reads the finished table instead of parsing
again, and a run that died half way leaves nothing a reader would pick up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlog.functions.ratings import rating_id
from starlog.functions.titles import with_title_parts
from starlog.functions.weeks import nearest_week
from starlog.keyed_table import KeyedTable
from starlog.operators.effects import predict
from starlog.plans.facts import TITLE_RX, WHITE
from starlog.plans.modelling import FINAL_MODEL_CTE
from starlog.plans.store import DEFAULT_GRID, TARGET_RMSE, RatingStore
from starlog.session import work_root
from starlog.sources.archives import extract_members
from starlog.sources.facts import distinct_ratings, enrich, valid_ratings
from starlog.sources.tables import read_table, table_path
from starlog.sources.text_lines import (parse_catalogue_lines, parse_item_lines,
                                        parse_rating_lines)
from starlog.storage import committed_attempts, fingerprint, stage, write_attempt

RATING_FIELDS = ["user_id", "film_id", "stars", "rated_at"]


# -- text rating export ---------------------------------------------------------

def _parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "rating_lines")
    target = f"{work_root(spark)}/starlog/rating-lines-{fingerprint(spark, [path])}"

    def build() -> DataFrame:
        parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
        return parsed.withColumn(
            "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    return stage(spark, target, build, partition_by=["outcome"])


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from a text export; lines that do not parse go to the quarantine."""
    return _parsed_export(spark, data_dir).where(F.col("outcome") == "accepted") \
        .select("file_name", "line_no", *RATING_FIELDS)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every export line that is not a valid rating, with the reason."""
    return _parsed_export(spark, data_dir).where(F.col("outcome") == "rejected") \
        .select("file_name", "line_no", "line", "reason")


# -- zip dumps ----------------------------------------------------------------

def archive_stage_dir(spark: SparkSession, listing_path: str) -> str:
    key = hashlib.sha1(listing_path.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/starlog/archives-{key}"


ARCHIVE_KEY = ["path", "modified_at", "length"]


def read_staged_batches(spark: SparkSession, stage_dir: str) -> DataFrame | None:
    attempts = committed_attempts(spark, stage_dir)
    if not attempts:
        return None
    parts = [spark.read.parquet(p).withColumn("_attempt", F.lit(i))
             for i, p in enumerate(attempts)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _status_rows(staged: DataFrame) -> DataFrame:
    """One row for each archive and member.  They lie in partitions of their own, so finding
    out which archives are staged does not read any lines."""
    return staged.where(~F.col("outcome").isin("accepted", "rejected"))


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Type the lines of both members in one pass; fields of the other member are NULL."""
    of_ratings = F.col("member") == "ratings"
    parsed = parse_rating_lines(lines).withColumnsRenamed({"film_id": "_film", "reason": "_reason"})
    parsed = parse_item_lines(parsed)
    return parsed.withColumns({
        "film_id": F.when(of_ratings, F.col("_film")).otherwise(F.col("film_id")),
        "reason": F.when(of_ratings, F.col("_reason")).otherwise(F.col("reason")),
        **{c: F.when(of_ratings, F.col(c)) for c in ("user_id", "stars", "rated_at")},
        **{c: F.when(~of_ratings, F.col(c)) for c in ("title", "genres")}}).drop("_film", "_reason")


def stage_archives(spark: SparkSession, archives: DataFrame, stage_dir: str) -> list[str]:
    """Unzip and parse archives not staged yet; return the committed batch folders.

    An archive counts as staged once a committed batch holds its (path,
    modified_at, length).  Running again with no new archive writes nothing.
    """
    done = read_staged_batches(spark, stage_dir)
    todo = archives
    if done is not None:
        todo = archives.join(_status_rows(done).select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_anti")
    if not todo.select("path").isEmpty():
        staged = parse_member_lines(extract_members(todo)).withColumn(
            "outcome", F.when(F.col("status") != "line", F.col("status"))
            .when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
        write_attempt(staged, stage_dir, partition_by=["member", "outcome"])
    return committed_attempts(spark, stage_dir)


def _staged_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    listing = table_path(data_dir, "dataset_archives")
    stage_dir = archive_stage_dir(spark, listing)
    archives = read_table(spark, data_dir, "dataset_archives")
    attempts = stage_archives(spark, archives, stage_dir)
    # Archives that are no longer listed stay staged but take no part.
    batches = read_staged_batches(spark, stage_dir)
    listed = archives.select(F.sum(F.xxhash64(*ARCHIVE_KEY).cast("decimal(38,0)"))).first()[0]
    # Newest version of each path; if a version was staged twice, its first batch.
    pick = _status_rows(batches).join(archives.select(*ARCHIVE_KEY), ARCHIVE_KEY, "left_semi") \
        .groupBy("path").agg(F.max_by(F.struct("modified_at", "length", "_attempt"),
                                      F.struct("modified_at", F.lit(0) - F.col("_attempt"))).alias("_pick"))
    chosen = batches.join(pick.select("path", "_pick.*"), [*ARCHIVE_KEY, "_attempt"], "left_semi") \
        .drop("_attempt")
    version = hashlib.sha1("|".join([*attempts, str(listed)]).encode()).hexdigest()[:16]
    return chosen, version


def archive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines of every readable dump, staged once per archive."""
    staged, _ = _staged_archives(spark, data_dir)
    return staged.where((F.col("member") == "ratings") & (F.col("outcome") == "accepted")) \
        .select("path", "line_no", *RATING_FIELDS)


def archive_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid catalogue lines of every readable dump, staged once per archive."""
    staged, _ = _staged_archives(spark, data_dir)
    return staged.where((F.col("member") == "items") & (F.col("outcome") == "accepted")) \
        .select("path", "line_no", "film_id", "title", "genres")


def archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive and member: ok, missing (member absent) or unreadable."""
    staged, _ = _staged_archives(spark, data_dir)
    return staged.where(F.col("line_no").isNull()).select("path", "member", "outcome")


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined dump lines with the first failed check."""
    staged, _ = _staged_archives(spark, data_dir)
    return staged.where(F.col("outcome") == "rejected") \
        .select("path", "member", "line_no", "line", "reason")


def archive_store(spark: SparkSession, data_dir: str) -> RatingStore:
    """A rating store whose facts come from the zip dumps instead of the stored log."""
    staged, version = _staged_archives(spark, data_dir)

    def build() -> DataFrame:
        ratings = staged.where((F.col("member") == "ratings") &
                               (F.col("outcome") == "accepted"))
        items = staged.where((F.col("member") == "items") & (F.col("outcome") == "accepted"))
        catalogue = items.groupBy("film_id").agg(
            F.min_by(F.struct("title", "genres"), F.struct("path", "line_no")).alias("_c")) \
            .select("film_id", "_c.title", "_c.genres")
        return enrich(distinct_ratings(ratings), catalogue)
    return RatingStore(spark, f"{work_root(spark)}/starlog/archive-facts-{version}", build)


def archive_to_report(spark: SparkSession, data_dir: str, target: float = TARGET_RMSE,
                      grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
    """The whole job from zip dumps: stage, parse, split, tune, refit, hold-out report."""
    return archive_store(spark, data_dir).report(target, grid)


# -- catalogue corrections ------------------------------------------------------

def catalogue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The maintained catalogue: each film with the correction line that set it, if any."""
    return KeyedTable(spark, folder, "film_id bigint, title string, genres string, "
                      "file_name string, line_no bigint", ["film_id"], ["file_name", "line_no"])


def apply_corrections(table: KeyedTable, films: DataFrame, lines: DataFrame) -> None:
    """Merge the correction files that are new to the catalogue table into it.

    The table starts as ``films``.  The valid line last in (file_name, line_no) order sets a
    film, so files may arrive in any order.  Files are noted as applied after their lines are
    in the table; a run that stops in between is repeated without effect.
    """
    spark, applied = table.spark, f"{table.folder}/applied"
    if table.next_number() == 0:
        table.change(films.select("film_id", "title", "genres", F.lit(None).cast("string").alias(
            "file_name"), F.lit(None).cast("bigint").alias("line_no")), 0)
    known = committed_attempts(spark, applied)
    files = lines.select("file_name").distinct()
    if known:
        files = files.join(spark.read.schema("file_name string").parquet(*known), "file_name", "left_anti")
    new_files = write_attempt(files, f"{table.folder}/arrived")
    files = spark.read.schema("file_name string").parquet(new_files)
    if files.isEmpty():
        return
    fixes = parse_catalogue_lines(lines.join(files, "file_name", "left_semi")).where("reason IS NULL")
    latest = fixes.groupBy("film_id").agg(F.max_by(
        F.struct("title", "genres", "file_name", "line_no"), F.struct("file_name", "line_no")).alias("_fix"))
    table.change(latest.select("film_id", "_fix.*"), table.next_number())
    write_attempt(files, applied)
    table.compact()


def latest_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue after all corrections so far, with the line that last set each film.

    One table is kept for each version of the catalogue and updated as correction files arrive.
    """
    films = table_path(data_dir, "films")
    table = catalogue_table(
        spark, f"{work_root(spark)}/starlog/catalogue-table-{fingerprint(spark, [films])}")
    apply_corrections(table, read_table(spark, data_dir, "films"),
                      read_table(spark, data_dir, "film_lines"))
    return table.read()


def catalogue_fix_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: correction lines that could not be applied, with the reason."""
    path = table_path(data_dir, "film_lines")
    target = f"{work_root(spark)}/starlog/film-line-rejects-{fingerprint(spark, [path])}"

    def build() -> DataFrame:
        fixes = parse_catalogue_lines(read_table(spark, data_dir, "film_lines"))
        return fixes.where(F.col("reason").isNotNull() & (F.col("reason") != "skipped")) \
            .select("file_name", "line_no", "line", "reason")
    return stage(spark, target, build)


def merge_catalogue_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction lines into the maintained catalogue table, and write those that
    cannot be applied to the quarantine."""
    catalogue_fix_rejects(spark, data_dir)
    return latest_catalogue(spark, data_dir).select("film_id", "title", "genres")


# -- one fact table from every delivery --------------------------------------------

def consolidate(sources: dict[str, DataFrame], catalogue: DataFrame) -> DataFrame:
    """Distinct ratings of several sources with the catalogue, and a column ``in_<source>`` for
    each that says whether it holds the fact.

    Equal ratings are one fact, within a source and across them; each task first merges its
    own, so redeliveries do not travel.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(*RATING_FIELDS, *[F.lit(name == other).alias(f"in_{other}") for other in sources])
        for name, df in sources.items()])
    held = [f"in_{name}" for name in sources]
    merged = rows.groupBy(*RATING_FIELDS).agg(*[F.max(c).alias(c) for c in held])
    return merged.join(catalogue.select("film_id", "title", "genres"), "film_id", "left").select(
        rating_id(*map(F.col, ("user_id", "film_id", "rated_at", "stars"))).alias("rating_id"),
        *RATING_FIELDS, "title", "genres", *held)


def consolidated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact table from the rating log, the text exports and the zip dumps, with the
    corrected catalogue; written once for each state of the deliveries."""
    names = ("film_ratings", "rating_lines", "dataset_archives", "films", "film_lines")
    version = fingerprint(spark, [table_path(data_dir, name) for name in names])
    rating_line_rejects(spark, data_dir)
    return stage(spark, f"{work_root(spark)}/starlog/consolidated-{version}", lambda: consolidate(
        {"log": valid_ratings(read_table(spark, data_dir, "film_ratings")),
         "export": load_rating_lines(spark, data_dir), "archive": archive_ratings(spark, data_dir)},
        merge_catalogue_fixes(spark, data_dir)))


# -- scoring a new export -------------------------------------------------------

def score_rating_export(spark: SparkSession, data_dir: str,
                        grid: Sequence[float] = DEFAULT_GRID) -> DataFrame:
    """Score every accepted line of a text export with the saved final model."""
    store = RatingStore.from_tables(spark, data_dir)
    model = store.final_model(grid)
    lines = load_rating_lines(spark, data_dir)
    films = with_title_parts(read_table(spark, data_dir, "films"))
    rows = lines.join(films.select("film_id", "genres", "year"), "film_id", "left") \
        .withColumn("review_week", nearest_week(F.col("rated_at")))
    return predict(rows, model).select("file_name", "line_no", "stars", "pred")


# -- DuckDB SQL stating each result, used to check the jobs --------------------


_PARSED_EXPORT = f"""
pl AS (
  SELECT file_name, line_no, line, t, string_split(t, '::') AS parts
  FROM (SELECT *, regexp_replace(regexp_replace(line, '\\r$', ''),
                                 '^{WHITE}+|{WHITE}+$', '', 'g') AS t FROM rating_lines)),
typed AS (
  SELECT file_name, line_no, line, t, len(parts) AS nf,
         CASE WHEN regexp_matches(parts[1], '^-?[0-9]+$') THEN TRY_CAST(parts[1] AS BIGINT) END
           AS user_id,
         CASE WHEN regexp_matches(parts[2], '^-?[0-9]+$') THEN TRY_CAST(parts[2] AS BIGINT) END
           AS film_id,
         CASE WHEN regexp_matches(parts[3], '^[0-9]+(\\.[0-9]+)?$')
               AND TRY_CAST(parts[3] AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0,
                                                   4.5, 5.0)
              THEN TRY_CAST(parts[3] AS DOUBLE) END AS stars,
         CASE WHEN regexp_matches(parts[4], '^-?[0-9]+$') THEN TRY_CAST(parts[4] AS BIGINT) END
           AS rated_at
  FROM pl),
export_parsed AS (
  SELECT *, CASE WHEN t = '' THEN 'empty line' WHEN nf <> 4 THEN 'not four fields'
                 WHEN user_id IS NULL THEN 'bad user_id' WHEN film_id IS NULL THEN 'bad film_id'
                 WHEN stars IS NULL THEN 'bad stars' WHEN rated_at IS NULL THEN 'bad rated_at'
            END AS reason
  FROM typed)"""

LOAD_RATING_LINES_SQL = f"""WITH {_PARSED_EXPORT}
SELECT file_name, line_no, user_id, film_id, stars, rated_at FROM export_parsed WHERE reason IS NULL"""

RATING_LINE_REJECTS_SQL = f"""WITH {_PARSED_EXPORT}
SELECT file_name, line_no, line, reason FROM export_parsed WHERE reason IS NOT NULL"""

MERGE_CATALOGUE_FIXES_SQL = r"""
WITH p AS (
  SELECT file_name, line_no, t, string_split(t, '::') AS parts
  FROM (SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t
        FROM film_lines)),
v AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_matches(parts[1], '^-?[0-9]+$') THEN TRY_CAST(parts[1] AS BIGINT) END
           AS film_id,
         parts[2] AS title,
         CASE WHEN len(parts) = 3 AND parts[3] <> '' THEN parts[3] END AS genres
  FROM p WHERE t <> '' AND NOT starts_with(t, '#') AND len(parts) IN (2, 3)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id
                                              ORDER BY file_name DESC, line_no DESC) AS rn
                 FROM v WHERE film_id IS NOT NULL) WHERE rn = 1)
SELECT coalesce(l.film_id, f.film_id) AS film_id,
       CASE WHEN l.film_id IS NOT NULL THEN l.title ELSE f.title END AS title,
       CASE WHEN l.film_id IS NOT NULL THEN l.genres ELSE f.genres END AS genres
FROM films f FULL JOIN latest l ON f.film_id = l.film_id"""

LATEST_CATALOGUE_SQL = MERGE_CATALOGUE_FIXES_SQL.replace(
    "\nFROM films f FULL JOIN", ",\n       l.file_name, l.line_no\nFROM films f FULL JOIN")

SCORE_RATING_EXPORT_SQL = f"""WITH {FINAL_MODEL_CTE}, {_PARSED_EXPORT},
fp AS (
  SELECT film_id, genres, regexp_matches(tt, '{TITLE_RX}') AS m,
         regexp_extract(tt, '{TITLE_RX}', 2) AS yt
  FROM (SELECT *, regexp_replace(title, '^{WHITE}+|{WHITE}+$', '', 'g') AS tt FROM films)),
ff AS (
  SELECT film_id, genres,
         CASE WHEN m THEN TRY_CAST(CASE WHEN length(yt) > 4 THEN split_part(yt, '-', 1)
                                        ELSE yt END AS INTEGER) END AS year
  FROM fp),
x AS (
  SELECT p.file_name, p.line_no, p.user_id, p.film_id, p.stars, f.genres, f.year,
         DATE '1970-01-01' + TRY_CAST(floor((p.rated_at + 43200) / 604800) * 7 + 3 AS INTEGER)
           AS review_week
  FROM export_parsed p LEFT JOIN ff f ON f.film_id = p.film_id WHERE p.reason IS NULL)
SELECT x.file_name, x.line_no, x.stars, mu.mu + e1.b + e2.b + e3.b + e4.b + e5.b AS pred
FROM x CROSS JOIN mu CROSS JOIN chosen c
  LEFT JOIN fe1 e1 ON e1.lam = c.lam AND e1.k IS NOT DISTINCT FROM x.film_id
  LEFT JOIN fe2 e2 ON e2.lam = c.lam AND e2.k IS NOT DISTINCT FROM x.user_id
  LEFT JOIN fe3 e3 ON e3.lam = c.lam AND e3.k IS NOT DISTINCT FROM x.genres
  LEFT JOIN fe4 e4 ON e4.lam = c.lam AND e4.k IS NOT DISTINCT FROM x.year
  LEFT JOIN fe5 e5 ON e5.lam = c.lam AND e5.k IS NOT DISTINCT FROM x.review_week"""
