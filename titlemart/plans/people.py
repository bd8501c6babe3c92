"""People jobs: cast lists, credit counts, rankings, crews, known-for titles,
profiles, professions, character names, posthumous credits, co-stars,
genres per performer and possible duplicate people.

Credits are heavily skewed — one show host holds about a tenth of all
principal lines — so every per-person count is a partial (map-side)
aggregate, and exact distinct counts use Spark's two-phase distinct
aggregation, which spreads a hot person over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.text import normal_form, split_list
from titlemart.operators.lookup import join_by_key
from titlemart.operators.pairs import SPLIT_ABOVE, member_pairs
from titlemart.operators.ranking import top_n
from titlemart.plans.clean import (acting_credits, check_sql, load_clean, names_by_person, principal_lines,
                                   titles_by_key)
from titlemart.plans.marts import facts_from_dumps
from titlemart.sources.dumps import read_dump
from titlemart.sources.sinks import materialized

CREDIT_COLUMNS = ("tconst", "ordering", "nconst", "category", "characters")


def distinct_acting_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acting credits with a billing order; identical repeated lines once."""
    return acting_credits(spark, base_dir).select(*CREDIT_COLUMNS).distinct()


def all_principal_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal lines of every category whose ordering parses."""
    return principal_lines(read_dump(spark, base_dir, "title_principals")).where(F.col("ordering").isNotNull())


def cast_list(credits: DataFrame, names: DataFrame) -> DataFrame:
    """Credits with the performer's name (NULL when unknown)."""
    return (join_by_key(credits, names.select("nconst", "primary_name"), "nconst")
            .select(*CREDIT_COLUMNS, "primary_name"))


def credit_counts(lines: DataFrame) -> DataFrame:
    """Per (person, category): distinct (title, order) credits and distinct titles."""
    return lines.groupBy("nconst", "category").agg(
        F.count_distinct(F.struct("tconst", "ordering")).alias("credits"),
        F.count_distinct("tconst").alias("titles"))


def top_people(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` people with the most distinct titles, ties by key."""
    per_person = (lines.where(F.col("nconst").isNotNull())
                  .groupBy("nconst").agg(F.count_distinct("tconst").alias("titles")))
    return top_n(per_person, [F.col("titles").desc(), F.col("nconst").asc()], n)


def director_summary(crew: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per director: rated titles, total votes and the vote-weighted rating."""
    pairs = (crew.select("tconst", F.explode(split_list("directors")).alias("director"))
             .distinct())
    rated = (ratings.where(F.col("average_rating").isNotNull() & F.col("number_of_votes").isNotNull())
             .select("tconst", "average_rating", "number_of_votes").distinct())
    joined = pairs.join(rated, "tconst")
    return (joined.groupBy("director")
            .agg(F.count_distinct("tconst").alias("rated_titles"),
                 F.sum("number_of_votes").cast("bigint").alias("total_votes"),
                 F.sum(F.col("average_rating") * F.col("number_of_votes")).alias("_weighted"))
            .select("director", "rated_titles", "total_votes",
                    F.try_divide(F.col("_weighted"), F.col("total_votes").cast("double")).alias("weighted_rating")))


def writer_directors(raw_crew: DataFrame) -> DataFrame:
    """(tconst, nconst) where the person is in a directors list and a writers
    list of lines with that key; keys compare as exact text.
    """
    def keys(col: str) -> DataFrame:
        return (raw_crew.where(F.col(col) != F.lit("\\N"))
                .select("tconst", F.explode(split_list(col)).alias("nconst")))
    return keys("directors").intersect(keys("writers"))


def known_for(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Each person's known-for list as (nconst, position, tconst, primary_title)."""
    tokens = (people.where(F.col("known_for_titles").isNotNull())
              .select("nconst", F.posexplode(split_list("known_for_titles")).alias("pos", "tconst"))
              .select("nconst", (F.col("pos") + 1).cast("int").alias("position"), "tconst")
              .distinct())
    return (tokens.join(titles.select("tconst", "primary_title"), "tconst", "left")
            .select("nconst", "position", "tconst", "primary_title"))


def profiles(names: DataFrame, credits: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per named person: name, life years, acted titles, career span."""
    acted = credits.where(F.col("tconst").isNotNull()).select("nconst", "tconst").distinct()
    spans = (acted.join(titles.select("tconst", "start_year"), "tconst", "left")
             .groupBy("nconst")
             .agg(F.count(F.lit(1)).alias("acting_titles"),
                  F.min("start_year").alias("first_year"), F.max("start_year").alias("last_year")))
    return (names.join(spans, "nconst", "left")
            .select("nconst", "primary_name", "birth_year", "death_year",
                    F.coalesce("acting_titles", F.lit(0)).cast("bigint").alias("acting_titles"),
                    "first_year", "last_year"))


def professions(people: DataFrame) -> DataFrame:
    """Distinct people per listed profession."""
    return (people.select("nconst", F.explode(split_list("primary_profession")).alias("profession"))
            .groupBy("profession").agg(F.count_distinct("nconst").alias("people")))


def character_names(credits: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` character names on the most distinct credits. A list is
    ``["A","B"]``: text between ``["`` and ``"]`` split at ``","``.
    """
    c = F.col("characters")
    inner = F.expr("substring(characters, 3, char_length(characters) - 4)")
    listed = credits.where(c.startswith('["') & c.endswith('"]'))
    names = (listed.select("tconst", "ordering", F.explode(split_list(inner, '","')).alias("character_name"))
             .distinct()
             .groupBy("character_name").agg(F.count(F.lit(1)).alias("credits")))
    return (top_n(names, [F.col("credits").desc(), F.col("character_name").asc()], n)
            .select("rank", "character_name", "credits"))


def posthumous(credits: DataFrame, names: DataFrame, titles: DataFrame) -> DataFrame:
    """Acting credits on titles that started more than a year after the
    performer's death.
    """
    dead = names.where(F.col("death_year").isNotNull()).select("nconst", "death_year")
    started = titles.where(F.col("start_year").isNotNull()).select("tconst", "start_year")
    return (join_by_key(credits.select("nconst", "tconst").distinct(), dead, "nconst", "inner").join(started, "tconst")
            .where(F.col("start_year") > F.col("death_year") + 1)
            .select("nconst", "tconst", "death_year", "start_year"))


def costars(credits: DataFrame, min_shared: int = 2, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Unordered pairs of performers sharing at least ``min_shared`` titles.

    Pairs come from each title's cast (a title with a very large cast is
    split over many tasks), so the work is the sum over titles of cast size
    squared; a person in many titles adds many pairs, but each pair is its
    own grouping key and the counts are combined map-side.
    """
    cast = credits.where(F.col("nconst").isNotNull()).select("tconst", "nconst").distinct()
    return (member_pairs(cast, "tconst", "nconst", split_above)
            .groupBy(F.col("a").alias("person_a"), F.col("b").alias("person_b"))
            .agg(F.count(F.lit(1)).alias("shared_titles"))
            .where(F.col("shared_titles") >= min_shared))


def name_duplicates(people: DataFrame) -> DataFrame:
    """People sharing a normalized name and birth year: one row per
    (group, person) for groups of two or more distinct keys. Group sizes are
    partial counts joined back, so a large group is never gathered in one task.
    """
    keyed = (people.where(F.col("nconst").isNotNull() & F.col("primary_name").isNotNull()
                          & F.col("birth_year").isNotNull())
             .select(normal_form("primary_name").alias("norm_name"), "birth_year", "nconst")
             .distinct())
    sizes = (keyed.groupBy("norm_name", "birth_year").agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") >= 2))
    return keyed.join(sizes, ["norm_name", "birth_year"]).select("norm_name", "birth_year", "nconst",
                                                                 "group_size")


def genre_counts_per_person(credits: DataFrame, facts: DataFrame) -> DataFrame:
    """Per (performer, genre): distinct rated titles of that genre they acted
    in — the people-side view of the genre mart. Fact genre lists are reduced
    to distinct (title, genre) pairs before meeting the credits.
    """
    genres = (facts.select("tconst", F.explode(split_list("genres")).alias("genre")).distinct())
    return (credits.select("nconst", "tconst").distinct().join(genres, "tconst")
            .groupBy("nconst", "genre").agg(F.count(F.lit(1)).alias("titles")))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def person_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return genre_counts_per_person(acting_credits(spark, base_dir).where(F.col("nconst").isNotNull()),
                                   facts_from_dumps(spark, base_dir))


def title_cast_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return cast_list(distinct_acting_credits(spark, base_dir), names_by_person(spark, base_dir))


def person_credit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_counts(all_principal_lines(spark, base_dir))


def top_people_by_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    best = materialized(top_people(all_principal_lines(spark, base_dir)), "top-people")
    names = names_by_person(spark, base_dir, best.select("nconst"))
    return best.join(names, "nconst", "left").select("rank", "nconst", "primary_name", "titles")


def director_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return director_summary(load_clean(spark, base_dir, "title_crew"), load_clean(spark, base_dir, "title_ratings"))


def writer_director_same_person(spark: SparkSession, base_dir: str) -> DataFrame:
    return writer_directors(read_dump(spark, base_dir, "title_crew"))


def known_for_resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    people = load_clean(spark, base_dir, "name_basics").distinct()
    return known_for(people, titles_by_key(spark, base_dir))


def person_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles(names_by_person(spark, base_dir), distinct_acting_credits(spark, base_dir),
                    titles_by_key(spark, base_dir))


def profession_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return professions(load_clean(spark, base_dir, "name_basics"))


def character_name_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return character_names(distinct_acting_credits(spark, base_dir))


def posthumous_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return posthumous(distinct_acting_credits(spark, base_dir), names_by_person(spark, base_dir),
                      titles_by_key(spark, base_dir))


def costar_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return costars(distinct_acting_credits(spark, base_dir))


def name_duplicate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_duplicates(load_clean(spark, base_dir, "name_basics"))


# Check SQL (DuckDB) for the jobs above.

TITLE_CAST_LIST_SQL = check_sql(
    """SELECT c.tconst, c.ordering, c.nconst, c.category, c.characters, n.primary_name
FROM (SELECT DISTINCT * FROM acting_credits) c LEFT JOIN names_by_person n ON c.nconst = n.nconst""",
    "acting_credits", "names_by_person")

PERSON_CREDIT_COUNTS_SQL = check_sql(
    """SELECT nconst, category, COUNT(DISTINCT (tconst, ordering)) AS credits, COUNT(DISTINCT tconst) AS titles
FROM principal_lines WHERE ordering IS NOT NULL GROUP BY nconst, category""", "principal_lines")

TOP_PEOPLE_BY_CREDITS_SQL = check_sql(
    """SELECT CAST(row_number() OVER (ORDER BY p.titles DESC, p.nconst) AS INTEGER) AS rank, p.nconst,
       n.primary_name, p.titles
FROM (SELECT nconst, COUNT(DISTINCT tconst) AS titles FROM principal_lines
      WHERE ordering IS NOT NULL AND nconst IS NOT NULL GROUP BY nconst
      ORDER BY titles DESC, nconst LIMIT 100) p
LEFT JOIN names_by_person n ON p.nconst = n.nconst""", "principal_lines", "names_by_person")

DIRECTOR_RATING_SUMMARY_SQL = check_sql(
    """WITH d AS (SELECT DISTINCT tconst, unnest(string_split(directors, ',')) AS director
           FROM clean_title_crew WHERE directors IS NOT NULL),
r AS (SELECT DISTINCT tconst, average_rating, number_of_votes FROM clean_title_ratings
      WHERE average_rating IS NOT NULL AND number_of_votes IS NOT NULL)
SELECT director, COUNT(DISTINCT tconst) AS rated_titles, CAST(SUM(number_of_votes) AS BIGINT) AS total_votes,
       CASE WHEN SUM(number_of_votes) = 0 THEN NULL
            ELSE SUM(average_rating * number_of_votes) / SUM(number_of_votes) END AS weighted_rating
FROM d JOIN r USING (tconst) GROUP BY director""", "clean_title_crew", "clean_title_ratings")

WRITER_DIRECTOR_SAME_PERSON_SQL = (
    """SELECT tconst, unnest(string_split(directors, ',')) AS nconst FROM title_crew WHERE directors <> '\\N'
INTERSECT
SELECT tconst, unnest(string_split(writers, ',')) AS nconst FROM title_crew WHERE writers <> '\\N'""")

KNOWN_FOR_RESOLVED_SQL = check_sql(
    """WITH k AS (SELECT DISTINCT nconst, CAST(generate_subscripts(l, 1) AS INTEGER) AS position,
                  unnest(l) AS tconst
           FROM (SELECT DISTINCT nconst, string_split(known_for_titles, ',') AS l FROM
                 (SELECT DISTINCT * FROM clean_name_basics) WHERE known_for_titles IS NOT NULL))
SELECT k.nconst, k.position, k.tconst, t.primary_title FROM k LEFT JOIN titles_by_key t ON k.tconst = t.tconst""",
    "clean_name_basics", "titles_by_key")

PERSON_PROFILE_SQL = check_sql(
    """WITH a AS (SELECT DISTINCT nconst, tconst FROM acting_credits WHERE tconst IS NOT NULL),
s AS (SELECT a.nconst, COUNT(*) AS acting_titles, MIN(t.start_year) AS first_year, MAX(t.start_year) AS last_year
      FROM a LEFT JOIN titles_by_key t ON a.tconst = t.tconst GROUP BY a.nconst)
SELECT n.nconst, n.primary_name, n.birth_year, n.death_year, COALESCE(s.acting_titles, 0) AS acting_titles,
       s.first_year, s.last_year
FROM names_by_person n LEFT JOIN s ON n.nconst = s.nconst""", "acting_credits", "names_by_person", "titles_by_key")

PROFESSION_COUNTS_SQL = check_sql(
    """SELECT profession, COUNT(DISTINCT nconst) AS people FROM (
  SELECT nconst, unnest(string_split(primary_profession, ',')) AS profession FROM clean_name_basics
  WHERE primary_profession IS NOT NULL) GROUP BY profession""", "clean_name_basics")

CHARACTER_NAME_FREQUENCY_SQL = check_sql(
    """WITH c AS (SELECT DISTINCT tconst, ordering, unnest(string_split(
               substring(characters, 3, length(characters) - 4), '","')) AS character_name
           FROM (SELECT DISTINCT * FROM acting_credits)
           WHERE starts_with(characters, '["') AND ends_with(characters, '"]')),
n AS (SELECT character_name, COUNT(*) AS credits FROM c GROUP BY character_name
      ORDER BY credits DESC, character_name LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY credits DESC, character_name) AS INTEGER) AS rank, character_name, credits
FROM n""", "acting_credits")

POSTHUMOUS_CREDITS_SQL = check_sql(
    """SELECT DISTINCT a.nconst, a.tconst, n.death_year, t.start_year
FROM acting_credits a JOIN names_by_person n ON a.nconst = n.nconst JOIN titles_by_key t ON a.tconst = t.tconst
WHERE n.death_year IS NOT NULL AND t.start_year IS NOT NULL AND t.start_year > n.death_year + 1""",
    "acting_credits", "names_by_person", "titles_by_key")

COSTAR_PAIRS_SQL = check_sql(
    """WITH c AS (SELECT DISTINCT tconst, nconst FROM acting_credits)
SELECT a.nconst AS person_a, b.nconst AS person_b, COUNT(*) AS shared_titles
FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY a.nconst, b.nconst HAVING COUNT(*) >= 2""", "acting_credits")

PERSON_GENRE_COUNTS_SQL = check_sql(
    """WITH g AS (SELECT DISTINCT tconst, genre FROM fact_tokens),
c AS (SELECT DISTINCT nconst, tconst FROM acting_credits WHERE nconst IS NOT NULL)
SELECT c.nconst, g.genre, COUNT(*) AS titles FROM c JOIN g ON c.tconst = g.tconst GROUP BY c.nconst, g.genre""",
    "acting_credits", "fact_tokens")
