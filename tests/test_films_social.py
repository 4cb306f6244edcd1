"""Film-rating and social-graph analyses against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relata.operators import relational
from relata.plans import films, social
from tests.conftest import data_dirs
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    (films.rating_report, films.RATING_REPORT_SQL),
    (films.rating_increases, films.RATING_INCREASES_SQL),
    (films.latest_is_best, films.LATEST_IS_BEST_SQL),
    (films.worst_before_best, films.WORST_BEFORE_BEST_SQL),
    (films.era_gap, films.ERA_GAP_SQL),
    (films.film_averages, films.FILM_AVERAGES_SQL),
    (films.film_year_bump, films.FILM_YEAR_BUMP_SQL),
    (films.rated_pairs_repeated, films.RATED_PAIRS_REPEATED_SQL),
    (social.symmetric_friendships, social.SYMMETRIC_FRIENDSHIPS_SQL),
    (social.mutual_likes, social.MUTUAL_LIKES_SQL),
    (social.isolated_members, social.ISOLATED_MEMBERS_SQL),
    (social.member_likes, social.MEMBER_LIKES_SQL),
    (social.same_grade_only, social.SAME_GRADE_ONLY_SQL),
    (social.like_introducers, social.LIKE_INTRODUCERS_SQL),
    (social.duplicate_names, social.DUPLICATE_NAMES_SQL),
    (social.popular_members, social.POPULAR_MEMBERS_SQL),
    (social.unreciprocated_likes, social.UNRECIPROCATED_LIKES_SQL),
    (social.friends_of_friends, social.FRIENDS_OF_FRIENDS_SQL),
    (social.friend_film_tips, social.FRIEND_FILM_TIPS_SQL),
]


@pytest.mark.parametrize("folder", sorted(data_dirs()))
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    path = data_dirs()[folder]
    assert_same_rows(query(spark, path), duckdb_over(path), sql)


def test_report_is_sorted_with_nulls_first(spark):
    rows = films.rating_report(spark, data_dirs()["odd"]).collect()
    keys = [tuple((v is not None, v) for v in r) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", sorted(data_dirs()))
def test_approximate_distinct_names_within_two_percent(spark, folder):
    path = data_dirs()[folder]
    exact = duckdb_over(path).execute("SELECT count(*), count(DISTINCT name) FROM people").fetchone()
    row = social.duplicate_names_approx(spark, path).first()
    assert row.rows == exact[0]
    assert abs(row.distinct_names_estimate - exact[1]) <= 0.02 * exact[1]


def test_film_year_bump_writes_table(spark, scratch):
    out = films.run_film_year_bump(spark, data_dirs()["sf0.001"], f"{scratch}/out")
    assert spark.read.parquet(out["films"]).columns == ["film_id", "title", "release_year", "director"]


def test_film_tips_take_more_tasks_for_more_rows(spark, monkeypatch):
    path = data_dirs()["sf0.001"]
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 500)
    tips = social.friend_film_tips(spark, path)
    assert tips.select(F.spark_partition_id()).distinct().count() > 8
    assert_same_rows(tips, duckdb_over(path), social.FRIEND_FILM_TIPS_SQL)
