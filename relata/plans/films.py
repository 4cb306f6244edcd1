"""Film-rating analyses: reports, rating histories per reviewer and film, and film averages.

``film_ratings`` has no key: a reviewer may rate a film several times and rows may
repeat, so every count here is over rating rows, repeats included. One film draws a
large share of all ratings; grouping per film is therefore always a partial
aggregation, and joins to ``films`` are left to adaptive planning, which splits or
broadcasts by the sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.session import scratch_location
from relata.sources.sinks import write_outputs
from relata.sources.tables import read_table

PAIR = ["reviewer_id", "film_id"]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def _reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").select(F.col("person_id").alias("reviewer_id"),
                                                        F.col("name").alias("reviewer_name"))


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films").select("film_id", "title")


def _repeat(count_col: str):
    """One output row per unit of ``count_col``: rows that stand for several identical rows."""
    return F.explode(F.array_repeat(F.lit(1), F.col(count_col).cast("int")))


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with reviewer name and film title, sorted by name, title, stars, date (NULL first)."""
    r = _ratings(spark, data_dir)
    return (
        r.join(_reviewers(spark, data_dir), "reviewer_id").join(_titles(spark, data_dir), "film_id")
        .select("reviewer_name", "title", "stars", "rated_on")
        .orderBy(F.asc_nulls_first("reviewer_name"), F.asc_nulls_first("title"), F.asc_nulls_first("stars"),
                 F.asc_nulls_first("rated_on"))
    )


RATING_REPORT_SQL = """
SELECT p.name AS reviewer_name, f.title, r.stars, r.rated_on
FROM film_ratings r JOIN people p ON r.reviewer_id = p.person_id JOIN films f ON r.film_id = f.film_id
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
"""


def rating_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each two ratings of a reviewer and film where the later gives more stars.

    Identical (date, stars) rows are counted first, the self-join runs on those
    counts, and the product of counts is expanded back into rows, so repeated rows
    pair separately without joining every copy with every copy.
    """
    r = _ratings(spark, data_dir).where(F.col("rated_on").isNotNull() & F.col("stars").isNotNull())
    c = r.groupBy(*PAIR, "rated_on", "stars").agg(F.count(F.lit(1)).alias("_n"))
    a = c.select(*PAIR, F.col("rated_on").alias("_d1"), F.col("stars").alias("_s1"), F.col("_n").alias("_n1"))
    b = c.select(*PAIR, F.col("rated_on").alias("_d2"), F.col("stars").alias("_s2"), F.col("_n").alias("_n2"))
    pairs = a.join(b, PAIR).where((F.col("_d1") < F.col("_d2")) & (F.col("_s1") < F.col("_s2")))
    return pairs.select(*PAIR, (F.col("_n1") * F.col("_n2")).alias("_n")).select(*PAIR, _repeat("_n").alias("_u")).drop("_u")


RATING_INCREASES_SQL = """
SELECT r1.reviewer_id, r1.film_id FROM film_ratings r1 JOIN film_ratings r2
  ON r1.reviewer_id = r2.reviewer_id AND r1.film_id = r2.film_id
WHERE r1.rated_on < r2.rated_on AND r1.stars < r2.stars
"""


def _pair_summary(r: DataFrame) -> DataFrame:
    return r.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_n"), F.min("stars").alias("_lo"), F.max("stars").alias("_hi"),
        F.max("rated_on").alias("_latest"),
    ).where(F.col("_n") > 1)


def latest_is_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """For pairs rated more than once, each rating row that is both the latest and the highest."""
    r = _ratings(spark, data_dir)
    kept = r.join(_pair_summary(r), PAIR).where(
        (F.col("stars") == F.col("_hi")) & (F.col("rated_on") == F.col("_latest"))
    )
    return kept.join(_reviewers(spark, data_dir), "reviewer_id").join(_titles(spark, data_dir), "film_id").select(
        "reviewer_id", "film_id", "reviewer_name", "title", "stars", "rated_on"
    )


LATEST_IS_BEST_SQL = """
WITH s AS (SELECT reviewer_id, film_id, max(stars) AS hi, max(rated_on) AS latest FROM film_ratings
           GROUP BY reviewer_id, film_id HAVING count(*) > 1)
SELECT r.reviewer_id, r.film_id, p.name AS reviewer_name, f.title, r.stars, r.rated_on
FROM film_ratings r JOIN s ON r.reviewer_id = s.reviewer_id AND r.film_id = s.film_id
JOIN people p ON r.reviewer_id = p.person_id JOIN films f ON r.film_id = f.film_id
WHERE r.stars = s.hi AND r.rated_on = s.latest
"""


def worst_before_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose lowest rating precedes their highest; one row per (lowest row, highest row) combination."""
    r = _ratings(spark, data_dir)
    s = r.join(_pair_summary(r).select(*PAIR, "_lo", "_hi"), PAIR).where(F.col("rated_on").isNotNull())
    lo = s.where(F.col("stars") == F.col("_lo")).groupBy(*PAIR, F.col("rated_on").alias("_dlo")).agg(
        F.count(F.lit(1)).alias("_nlo"))
    hi = s.where(F.col("stars") == F.col("_hi")).groupBy(*PAIR, F.col("rated_on").alias("_dhi")).agg(
        F.count(F.lit(1)).alias("_nhi"))
    combos = lo.join(hi, PAIR).where(F.col("_dlo") < F.col("_dhi")).select(
        *PAIR, (F.col("_nlo") * F.col("_nhi")).alias("_n"))
    named = combos.join(_reviewers(spark, data_dir), "reviewer_id").join(_titles(spark, data_dir), "film_id")
    return named.select("reviewer_name", "title", _repeat("_n").alias("_u")).drop("_u")


WORST_BEFORE_BEST_SQL = """
WITH s AS (SELECT reviewer_id, film_id, min(stars) AS lo, max(stars) AS hi FROM film_ratings
           GROUP BY reviewer_id, film_id HAVING count(*) > 1)
SELECT p.name AS reviewer_name, f.title
FROM s JOIN film_ratings a ON a.reviewer_id = s.reviewer_id AND a.film_id = s.film_id AND a.stars = s.lo
JOIN film_ratings b ON b.reviewer_id = s.reviewer_id AND b.film_id = s.film_id AND b.stars = s.hi
JOIN people p ON s.reviewer_id = p.person_id JOIN films f ON s.film_id = f.film_id
WHERE a.rated_on < b.rated_on
"""


def _film_means(r: DataFrame) -> DataFrame:
    return r.groupBy("film_id").agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("ratings"))


def era_gap(spark: SparkSession, data_dir: str, year: int = 1980) -> DataFrame:
    """Mean film average of films released after ``year`` minus that of films released before it."""
    films = read_table(spark, data_dir, "films").select("film_id", "release_year")
    m = _film_means(_ratings(spark, data_dir)).join(films, "film_id")
    return m.agg(
        (F.avg(F.when(F.col("release_year") > year, F.col("avg_stars")))
         - F.avg(F.when(F.col("release_year") < year, F.col("avg_stars")))).alias("gap")
    )


ERA_GAP_SQL = """
WITH m AS (SELECT f.film_id, f.release_year, avg(r.stars) AS a FROM film_ratings r JOIN films f ON r.film_id = f.film_id
           GROUP BY f.film_id, f.release_year)
SELECT (SELECT avg(a) FROM m WHERE release_year > 1980) - (SELECT avg(a) FROM m WHERE release_year < 1980) AS gap
"""


def film_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated film with its columns, mean stars and number of ratings."""
    films = read_table(spark, data_dir, "films")
    return _film_means(_ratings(spark, data_dir)).join(films, "film_id").select(
        "film_id", "title", "release_year", "director", "avg_stars", "ratings"
    )


FILM_AVERAGES_SQL = """
SELECT f.film_id, f.title, f.release_year, f.director, avg(r.stars) AS avg_stars, count(*) AS ratings
FROM films f JOIN film_ratings r ON r.film_id = f.film_id
GROUP BY f.film_id, f.title, f.release_year, f.director
"""


def bumped_films(spark: SparkSession, data_dir: str, years: int = 25) -> DataFrame:
    """The films table with films averaging at least four stars moved ``years`` later."""
    films = read_table(spark, data_dir, "films")
    means = _film_means(_ratings(spark, data_dir)).select("film_id", "avg_stars")
    hit = F.coalesce(F.col("avg_stars") >= 4, F.lit(False))
    return films.join(means, "film_id", "left").select(
        "film_id", "title",
        F.when(hit, F.col("release_year") + years).otherwise(F.col("release_year")).alias("release_year"),
        "director", hit.alias("updated"),
    )


def run_film_year_bump(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    """Batch job: write the per-film update report, then the updated films table from it."""
    out = write_outputs(spark, output_dir, {"updates": bumped_films(spark, input_dir)})
    bumped = spark.read.parquet(out["updates"])
    out.update(write_outputs(spark, output_dir, {"films": bumped.drop("updated")}))
    return out


def film_year_bump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: the new release year and whether the four-star rule moved it, as written by the job."""
    out = run_film_year_bump(spark, data_dir, scratch_location(spark, "film-year-bump"))
    return spark.read.parquet(out["updates"]).select("film_id", "release_year", "updated")


FILM_YEAR_BUMP_SQL = """
WITH m AS (SELECT film_id, avg(stars) AS a FROM film_ratings GROUP BY film_id)
SELECT f.film_id, CASE WHEN m.a >= 4 THEN f.release_year + 25 ELSE f.release_year END AS release_year,
       coalesce(m.a >= 4, false) AS updated
FROM films f LEFT JOIN m ON f.film_id = m.film_id
"""


def rated_pairs_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer-film pairs with more than one rating row, and their number."""
    return _ratings(spark, data_dir).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("ratings")).where(F.col("ratings") > 1)


RATED_PAIRS_REPEATED_SQL = """
SELECT reviewer_id, film_id, count(*) AS ratings FROM film_ratings GROUP BY reviewer_id, film_id HAVING count(*) > 1
"""

