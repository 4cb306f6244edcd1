"""Social-graph analyses over members (``people``) and their links (``person_links``).

A ``friend`` link is stored once, in either direction, and means both ways; a
``like`` is directed. Every analysis is a composition of semi, anti and equi joins on
edge tables, so none needs a product of members. One member is liked from
everywhere: in-degrees are counted with partial aggregation, and the joins on that
member are left to adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relata.operators.relational import dealt, salted_join, tasks_for
from relata.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "person_links").where(F.col("kind") == kind)


def likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed likes ``(a, b)`` between different members."""
    return _links(spark, data_dir, "like").where(F.col("src_id") != F.col("dst_id")).select(
        F.col("src_id").alias("a"), F.col("dst_id").alias("b")).distinct()


def friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct friendships in both directions ``(a, b)``, self-links left out."""
    f = _links(spark, data_dir, "friend").where(F.col("src_id") != F.col("dst_id"))
    tasks = tasks_for(spark, 2 * read_table(spark, data_dir, "person_links").count())
    both = f.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b")).union(
        f.select(F.col("dst_id").alias("a"), F.col("src_id").alias("b")))
    return dealt(both, tasks, "a", "b").distinct()


def _names(spark: SparkSession, data_dir: str, id_col: str, name_col: str) -> DataFrame:
    return read_table(spark, data_dir, "people").select(F.col("person_id").alias(id_col), F.col("name").alias(name_col))


def symmetric_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored friendship and its reverse; repeats and self-links kept."""
    f = _links(spark, data_dir, "friend")
    return f.select(F.col("src_id").alias("id1"), F.col("dst_id").alias("id2")).unionAll(
        f.select(F.col("dst_id").alias("id1"), F.col("src_id").alias("id2")))


SYMMETRIC_FRIENDSHIPS_SQL = """
SELECT src_id AS id1, dst_id AS id2 FROM person_links WHERE kind = 'friend'
UNION ALL SELECT dst_id, src_id FROM person_links WHERE kind = 'friend'
"""


def mutual_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who like each other, once per pair, the first name sorting strictly before the second."""
    lk = likes(spark, data_dir)
    back = lk.select(F.col("b").alias("a"), F.col("a").alias("b"))
    m = lk.join(back, ["a", "b"], "left_semi")
    named = m.join(_names(spark, data_dir, "a", "name1"), "a").join(_names(spark, data_dir, "b", "name2"), "b")
    return named.where(F.col("name1") < F.col("name2")).select(
        F.col("a").alias("id1"), "name1", F.col("b").alias("id2"), "name2")


MUTUAL_LIKES_SQL = """
WITH l AS (SELECT DISTINCT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'like' AND src_id <> dst_id)
SELECT x.a AS id1, p1.name AS name1, x.b AS id2, p2.name AS name2
FROM l x JOIN l y ON x.a = y.b AND x.b = y.a
JOIN people p1 ON p1.person_id = x.a JOIN people p2 ON p2.person_id = x.b
WHERE p1.name < p2.name
"""


def isolated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who neither like anyone nor are liked by anyone."""
    lk = _links(spark, data_dir, "like")
    # Distinct endpoints: the member liked by everyone collapses map-side instead of
    # arriving at one task as one row per like.
    ends = lk.select(F.col("src_id").alias("_m")).union(lk.select(F.col("dst_id").alias("_m"))).distinct()
    people = read_table(spark, data_dir, "people")
    return people.join(ends, F.col("person_id") == F.col("_m"), "left_anti").select("person_id", "name", "grade")


ISOLATED_MEMBERS_SQL = """
SELECT person_id, name, grade FROM people p
WHERE NOT EXISTS (SELECT 1 FROM person_links l WHERE l.kind = 'like' AND (l.src_id = p.person_id OR l.dst_id = p.person_id))
"""


def member_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member with each like they gave or received; members without any have one row with NULL ends."""
    lk = _links(spark, data_dir, "like").select("src_id", "dst_id")
    # Each like once per end, a self-like once.
    ends = lk.select(F.explode(F.array_distinct(F.array("src_id", "dst_id"))).alias("person_id"), "src_id", "dst_id")
    people = read_table(spark, data_dir, "people").select("person_id", "name")
    # An inner join can split the member liked from everywhere, which a left join from people can't.
    without = people.join(ends.select("person_id").distinct(), "person_id", "left_anti").select(
        "*", F.lit(None).cast("long").alias("src_id"), F.lit(None).cast("long").alias("dst_id"))
    return people.join(ends, "person_id").unionByName(without)


MEMBER_LIKES_SQL = """
WITH l AS (SELECT src_id, dst_id FROM person_links WHERE kind = 'like'),
e AS (SELECT src_id AS member, * FROM l UNION ALL SELECT dst_id, * FROM l WHERE dst_id IS DISTINCT FROM src_id)
SELECT p.person_id, p.name, e.src_id, e.dst_id FROM people p LEFT JOIN e ON e.member = p.person_id
"""


def same_grade_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with no friend in another grade; friendless members qualify."""
    people = read_table(spark, data_dir, "people")
    g1 = people.select(F.col("person_id").alias("a"), F.col("grade").alias("_ga"))
    g2 = people.select(F.col("person_id").alias("b"), F.col("grade").alias("_gb"))
    cross = friendships(spark, data_dir).join(g1, "a").join(g2, "b").where(F.col("_ga") != F.col("_gb"))
    mixed = cross.select("a").distinct()
    return people.join(mixed, F.col("person_id") == F.col("a"), "left_anti").select("person_id", "name", "grade")


SAME_GRADE_ONLY_SQL = """
WITH f AS (SELECT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'friend' AND src_id <> dst_id
           UNION SELECT dst_id, src_id FROM person_links WHERE kind = 'friend' AND src_id <> dst_id)
SELECT person_id, name, grade FROM people p
WHERE NOT EXISTS (SELECT 1 FROM f JOIN people q ON q.person_id = f.b
                  WHERE f.a = p.person_id AND q.grade <> p.grade)
"""


def like_introducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each like between non-friends, every common friend who could introduce them."""
    lk, fr = likes(spark, data_dir), friendships(spark, data_dir)
    strangers = lk.join(fr, ["a", "b"], "left_anti")
    via = strangers.join(fr.select("a", F.col("b").alias("c")), "a")
    common = via.join(fr.select(F.col("a").alias("c"), "b"), ["c", "b"], "left_semi")
    named = (
        common.join(_names(spark, data_dir, "a", "a_name"), "a")
        .join(_names(spark, data_dir, "b", "b_name"), "b")
        .join(_names(spark, data_dir, "c", "c_name"), "c")
    )
    return named.select(F.col("a").alias("a_id"), "a_name", F.col("b").alias("b_id"), "b_name",
                        F.col("c").alias("c_id"), "c_name")


LIKE_INTRODUCERS_SQL = """
WITH l AS (SELECT DISTINCT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'like' AND src_id <> dst_id),
f AS (SELECT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'friend' AND src_id <> dst_id
      UNION SELECT dst_id, src_id FROM person_links WHERE kind = 'friend' AND src_id <> dst_id)
SELECT l.a AS a_id, pa.name AS a_name, l.b AS b_id, pb.name AS b_name, f1.b AS c_id, pc.name AS c_name
FROM l JOIN f f1 ON f1.a = l.a JOIN f f2 ON f2.a = f1.b AND f2.b = l.b
JOIN people pa ON pa.person_id = l.a JOIN people pb ON pb.person_id = l.b JOIN people pc ON pc.person_id = f1.b
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.a = l.a AND f.b = l.b)
"""


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member rows minus distinct exact names."""
    return read_table(spark, data_dir, "people").agg(
        (F.count(F.lit(1)) - F.count_distinct("name")).alias("duplicates"))


DUPLICATE_NAMES_SQL = "SELECT count(*) - count(DISTINCT name) AS duplicates FROM people"


def duplicate_names_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct exact names.

    The DataSketches HLL sketch with ``2**lg_config_k`` buckets has a relative standard
    error of about ``1.04 / sqrt(2**lg_config_k)`` -- 0.4% at the default -- and its
    compact binary sketches merge across partitions, so the cost is one pass with a
    tiny shuffle.
    """
    return read_table(spark, data_dir, "people").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_config_k)).cast("double").alias("distinct_names_estimate"),
    )


def popular_members(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Members liked by more than ``n`` distinct others."""
    likers = likes(spark, data_dir).groupBy(F.col("b").alias("person_id")).agg(F.count(F.lit(1)).alias("likers"))
    people = read_table(spark, data_dir, "people").select("person_id", "name")
    return likers.where(F.col("likers") > n).join(people, "person_id").select("person_id", "name", "likers")


POPULAR_MEMBERS_SQL = """
SELECT p.person_id, p.name, count(DISTINCT l.src_id) AS likers
FROM people p JOIN person_links l ON l.dst_id = p.person_id AND l.kind = 'like' AND l.src_id <> l.dst_id
GROUP BY p.person_id, p.name HAVING count(DISTINCT l.src_id) > 1
"""


def unreciprocated_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes between friends that are not returned."""
    lk, fr = likes(spark, data_dir), friendships(spark, data_dir)
    back = lk.select(F.col("b").alias("a"), F.col("a").alias("b"))
    one_way = lk.join(fr, ["a", "b"], "left_semi").join(back, ["a", "b"], "left_anti")
    named = one_way.join(_names(spark, data_dir, "a", "a_name"), "a").join(_names(spark, data_dir, "b", "b_name"), "b")
    return named.select(F.col("a").alias("a_id"), "a_name", F.col("b").alias("b_id"), "b_name")


UNRECIPROCATED_LIKES_SQL = """
WITH l AS (SELECT DISTINCT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'like' AND src_id <> dst_id),
f AS (SELECT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'friend' AND src_id <> dst_id
      UNION SELECT dst_id, src_id FROM person_links WHERE kind = 'friend' AND src_id <> dst_id)
SELECT l.a AS a_id, pa.name AS a_name, l.b AS b_id, pb.name AS b_name
FROM l JOIN people pa ON pa.person_id = l.a JOIN people pb ON pb.person_id = l.b
WHERE EXISTS (SELECT 1 FROM f WHERE f.a = l.a AND f.b = l.b)
  AND NOT EXISTS (SELECT 1 FROM l r WHERE r.a = l.b AND r.b = l.a)
"""


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordered pairs who share a friend but are not friends themselves.

    One join of the friendship table with itself on the shared friend, salted by each
    member's number of friends, then de-duplication and an anti join of existing friendships.
    """
    fr = friendships(spark, data_dir)
    # A member with d friends is the shared friend of d*d pairs.
    two_hop = salted_join(fr, fr.select(F.col("a").alias("b"), F.col("b").alias("c")), "b", "a").where(
        F.col("a") != F.col("c"))
    pairs = two_hop.select("a", F.col("c").alias("b")).distinct()
    return pairs.join(fr, ["a", "b"], "left_anti").select(F.col("a").alias("id1"), F.col("b").alias("id2"))


FRIENDS_OF_FRIENDS_SQL = """
WITH f AS (SELECT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'friend' AND src_id <> dst_id
           UNION SELECT dst_id, src_id FROM person_links WHERE kind = 'friend' AND src_id <> dst_id)
SELECT DISTINCT x.a AS id1, y.b AS id2 FROM f x JOIN f y ON x.b = y.a
WHERE x.a <> y.b AND NOT EXISTS (SELECT 1 FROM f z WHERE z.a = x.a AND z.b = y.b)
"""


def friend_film_tips(spark: SparkSession, data_dir: str, tips: int = 10, stars: int = 4) -> DataFrame:
    """Up to ``tips`` films for every member that most of their friends recommend and they have not rated.

    A friend recommends a film if their ratings of it average ``stars`` or more. Ties go to the smaller film id.
    """
    ratings, people = read_table(spark, data_dir, "film_ratings"), read_table(spark, data_dir, "people").select("person_id")
    films = read_table(spark, data_dir, "films").select("film_id", "title")
    n_ratings, n_people = ratings.count(), people.count()
    # Each rating may be passed on to every friend, and a link makes two people friends.
    passed_on = n_ratings * 2 * _links(spark, data_dir, "friend").count() // max(1, n_people)
    by_rating, by_tip = tasks_for(spark, n_ratings), tasks_for(spark, passed_on)
    recommended = dealt(ratings, by_rating, "reviewer_id", "film_id").groupBy(F.col("reviewer_id").alias("b"), "film_id").agg(
        F.sum("stars").alias("_sum"), F.count("stars").alias("_n")).where((F.col("_n") > 0) & (F.col("_sum") >= stars * F.col("_n")))
    known = films.select("film_id").distinct()
    recommended = salted_join(recommended.select("b", "film_id"), known, "film_id", "b", sizes=ratings, tasks=by_rating)
    # Every film of a member with many friends is passed on to each of them.
    told = salted_join(friendships(spark, data_dir), recommended, "b", "a", tasks=by_tip)
    told = told.select(F.col("a").alias("person_id"), "film_id", F.lit(1).alias("friend"))
    rated = ratings.select(F.col("reviewer_id").alias("person_id"), "film_id", F.lit(None).cast("int").alias("friend"))
    # A member's own rating is a row without a friend, and rules the film out.
    counted = dealt(told.union(rated), by_tip, "person_id").groupBy("person_id", "film_id").agg(
        F.count("friend").alias("friends"), F.count(F.lit(1)).alias("_rows")).where("friends = _rows").drop("_rows")
    order = Window.partitionBy("person_id").orderBy(F.desc("friends"), "film_id")
    best = counted.join(dealt(people, by_tip, "person_id"), "person_id", "left_semi").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= tips)
    named = salted_join(best, films, "film_id", "person_id", sizes=ratings, tasks=tasks_for(spark, n_people * tips))
    return named.select("person_id", "place", "film_id", "title", "friends")


FRIEND_FILM_TIPS_SQL = """
WITH f AS (SELECT src_id AS a, dst_id AS b FROM person_links WHERE kind = 'friend' AND src_id <> dst_id
           UNION SELECT dst_id, src_id FROM person_links WHERE kind = 'friend' AND src_id <> dst_id),
good AS (SELECT reviewer_id, film_id FROM film_ratings GROUP BY ALL HAVING avg(stars) >= 4),
c AS (SELECT f.a AS person_id, g.film_id, count(*) AS friends FROM f JOIN good g ON g.reviewer_id = f.b
      WHERE f.a IN (SELECT person_id FROM people)
        AND NOT EXISTS (SELECT 1 FROM film_ratings r WHERE r.reviewer_id = f.a AND r.film_id = g.film_id) GROUP BY ALL)
SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY friends DESC, film_id) AS place, film_id, title, friends
FROM c JOIN films USING (film_id) QUALIFY place <= 10
"""
