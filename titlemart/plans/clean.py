"""Cleaners: one raw dump in, one typed table out.

Rules shared by all seven: a field that is NULL or exactly ``\\N`` becomes
NULL; an INT field keeps a value only for an optional sign and ASCII digits
within 32-bit range; a DOUBLE only for a plain decimal number; all other text
is kept byte for byte. Every line is kept (repeats and stray header lines
included) unless the dataset has its own filter. Each cleaner is a single
projection over the scan, so its filter reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.parse import nullify_marker, parse_double, parse_int
from titlemart.operators.relational import recode_expr
from titlemart.sources.dumps import dump_spec, read_dump

# Title-page address of the catalogue; the link column is this plus the key.
LINK_PREFIX = "https://www.imdb.com/title/"

# Title types kept by the title cleaner, and the names they are recoded to.
KEPT_TITLE_TYPES = {
    "movie": "Movie",
    "tvSeries": "TvSeries",
    "tvMiniSeries": "TvMiniSeries",
    "tvMovie": "TvMovie",
    "video": "Video",
}

# Credits whose category starts with this prefix are acting credits.
ACTING_PREFIX = "act"


def _text(name: str) -> Column:
    return nullify_marker(F.col(name))


def _int(name: str) -> Column:
    return parse_int(_text(name))


def clean_name_basics(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("nconst").alias("nconst"),
        _text("primaryName").alias("primary_name"),
        _int("birthYear").alias("birth_year"),
        _int("deathYear").alias("death_year"),
        _text("primaryProfession").alias("primary_profession"),
        _text("knownForTitles").alias("known_for_titles"),
    )


def clean_title_akas(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("titleId").alias("tconst"),
        _int("ordering").alias("ordering"),
        _text("title").alias("title"),
        _text("region").alias("region"),
        _text("language").alias("language"),
        _text("types").alias("types"),
        _text("attributes").alias("attributes"),
        _int("isOriginalTitle").alias("is_original_title"),
    )


def title_lines(raw: DataFrame, keep_raw_title: bool = False) -> DataFrame:
    """Title lines parsed like the title cleaner but with no type filter and
    the raw type text kept; optionally the dump's title text as ``raw_title``.
    """
    extra = [F.col("primaryTitle").alias("raw_title")] if keep_raw_title else []
    return raw.select(
        _text("tconst").alias("tconst"),
        _text("titleType").alias("title_type"),
        _text("primaryTitle").alias("primary_title"),
        _text("originalTitle").alias("original_title"),
        _int("isAdult").alias("is_adult"),
        _int("startYear").alias("start_year"),
        _int("endYear").alias("end_year"),
        _int("runtimeMinutes").alias("runtime_minutes"),
        _text("genres").alias("genres"),
        *extra,
    )


def clean_title_basics(raw: DataFrame, link_prefix: str = LINK_PREFIX) -> DataFrame:
    """Keep five title types (exact, case-sensitive), recode them, type the
    numbers and add the title-page link. The type filter runs on the raw
    text, so it is pushed into the scan.
    """
    kept = raw.where(F.col("titleType").isin(list(KEPT_TITLE_TYPES)))
    tconst = _text("tconst")
    return kept.select(
        tconst.alias("tconst"),
        recode_expr(F.col("titleType"), KEPT_TITLE_TYPES).alias("title_type"),
        _text("primaryTitle").alias("primary_title"),
        _text("originalTitle").alias("original_title"),
        _int("isAdult").alias("is_adult"),
        _int("startYear").alias("start_year"),
        _int("endYear").alias("end_year"),
        _int("runtimeMinutes").alias("runtime_minutes"),
        _text("genres").alias("genres"),
        F.concat(F.lit(link_prefix), tconst).alias("title_link"),
    )


def clean_title_crew(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("tconst").alias("tconst"),
        _text("directors").alias("directors"),
        _text("writers").alias("writers"),
    )


def clean_title_episode(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("tconst").alias("tconst"),
        _text("parentTconst").alias("parent_tconst"),
        _int("seasonNumber").alias("season_number"),
        _int("episodeNumber").alias("episode_number"),
    )


def principal_lines(raw: DataFrame) -> DataFrame:
    """Principal lines parsed like the principals cleaner, every category kept."""
    return raw.select(
        _text("tconst").alias("tconst"),
        _int("ordering").alias("ordering"),
        _text("nconst").alias("nconst"),
        _text("category").alias("category"),
        _text("characters").alias("characters"),
    )


def clean_title_principals(raw: DataFrame) -> DataFrame:
    """Acting credits only (category starts with ``act``, case-sensitive,
    untrimmed); the job field is dropped. The prefix test is pushed into the
    scan as a starts-with filter.
    """
    return principal_lines(raw.where(F.col("category").startswith(ACTING_PREFIX)))


def clean_title_ratings(raw: DataFrame) -> DataFrame:
    return raw.select(
        _text("tconst").alias("tconst"),
        parse_double(_text("averageRating")).alias("average_rating"),
        _int("numVotes").alias("number_of_votes"),
    )


CLEANERS = {
    "name_basics": clean_name_basics,
    "title_akas": clean_title_akas,
    "title_basics": clean_title_basics,
    "title_crew": clean_title_crew,
    "title_episode": clean_title_episode,
    "title_principals": clean_title_principals,
    "title_ratings": clean_title_ratings,
}


def clean(name: str, raw: DataFrame) -> DataFrame:
    """Clean one dump by name; an unknown name raises."""
    dump_spec(name)
    return CLEANERS[name](raw)


def load_clean(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a dump's Parquet copy and clean it."""
    return clean(name, read_dump(spark, base_dir, name))


def acting_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean acting credits with a parseable billing order."""
    return load_clean(spark, base_dir, "title_principals").where(F.col("ordering").isNotNull())


def names_by_person(spark: SparkSession, base_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """One clean name row per person of the dump in ``base_dir``. ``keys`` limits the
    result to the people listed there.
    """
    names = load_clean(spark, base_dir, "name_basics")
    return one_row_per_person(names if keys is None else names.join(keys, "nconst", "left_semi"))


def one_row_per_person(names: DataFrame) -> DataFrame:
    """Clean name rows, one per person: where a key has several distinct rows,
    the one with the smallest name wins. Reduced with a max-by style
    aggregate, so a repeated key is combined map-side.
    """
    names = names.where(F.col("nconst").isNotNull())
    cols = ["primary_name", "birth_year", "death_year", "primary_profession", "known_for_titles"]
    return names.groupBy("nconst").agg(F.min(nulls_last_key(cols)).alias("r")).select("nconst", *(F.col(f"r.{c}") for c in cols))


def nulls_last_key(cols: list[str]) -> Column:
    """A sort key over columns that orders NULL after every value in each. It holds the columns under their names."""
    return F.struct(*[x for c in cols for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])


def titles_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """One title line per key of the dump in ``base_dir``, any type."""
    return one_line_per_title(read_dump(spark, base_dir, "title_basics"))


def one_line_per_title(raw: DataFrame) -> DataFrame:
    """Parsed title lines, one per key, any type: where a key has several distinct
    lines, the one with the smallest primary title text (as in the dump, byte
    order, the marker included) wins. Reduced with an aggregate, so repeated
    keys combine map-side.
    """
    lines = title_lines(raw, keep_raw_title=True).where(F.col("tconst").isNotNull())
    cols = ["title_type", "original_title", "is_adult", "start_year", "end_year", "runtime_minutes", "genres"]
    # The smallest sort key holds the whole line, so nothing else moves; the parsed title follows from the text.
    least = F.min(F.struct("raw_title", nulls_last_key(cols).alias("rest"))).alias("r")
    return lines.groupBy("tconst").agg(least).select("tconst", nullify_marker("r.raw_title").alias("primary_title"),
                                                     *(F.col(f"r.rest.{c}") for c in cols))


# Check SQL (DuckDB dialect) over the raw dumps registered as views under
# their names. It restates the cleaning rules independently of the Spark code
# above; tests compare each job with the statement built from these parts.

def _sql_text(c: str) -> str:
    return f"NULLIF({c}, '\\N')"


def _sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _sql_double(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({c} AS DOUBLE) END")


_TYPE_CASE = ("CASE titleType " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in KEPT_TITLE_TYPES.items())
              + " END")
_KEPT_IN = ", ".join(f"'{k}'" for k in KEPT_TITLE_TYPES)

_TITLE_LINE_COLS = (f"{_sql_text('tconst')} AS tconst, {_sql_text('primaryTitle')} AS primary_title, "
                    f"{_sql_text('originalTitle')} AS original_title, {_sql_int('isAdult')} AS is_adult, "
                    f"{_sql_int('startYear')} AS start_year, {_sql_int('endYear')} AS end_year, "
                    f"{_sql_int('runtimeMinutes')} AS runtime_minutes, {_sql_text('genres')} AS genres")



def _sql_nulls_last(cols: list[str]) -> str:
    return ", ".join(f"{c} IS NULL, {c}" for c in cols)


_NAME_KEY = "(" + _sql_nulls_last(["primary_name", "birth_year", "death_year", "primary_profession",
                                   "known_for_titles"]) + ")"
_TITLE_KEY = "(raw_title, " + _sql_nulls_last(["primary_title", "title_type", "original_title", "is_adult",
                                               "start_year", "end_year", "runtime_minutes", "genres"]) + ")"

# Name -> (CTE body, names of the CTEs it reads).
CHECK_CTES: dict[str, tuple[str, tuple[str, ...]]] = {
    "clean_name_basics": (
        f"SELECT {_sql_text('nconst')} AS nconst, {_sql_text('primaryName')} AS primary_name, "
        f"{_sql_int('birthYear')} AS birth_year, {_sql_int('deathYear')} AS death_year, "
        f"{_sql_text('primaryProfession')} AS primary_profession, "
        f"{_sql_text('knownForTitles')} AS known_for_titles FROM name_basics", ()),
    "clean_title_akas": (
        f"SELECT {_sql_text('titleId')} AS tconst, {_sql_int('ordering')} AS ordering, "
        f"{_sql_text('title')} AS title, {_sql_text('region')} AS region, {_sql_text('language')} AS language, "
        f"{_sql_text('types')} AS types, {_sql_text('attributes')} AS attributes, "
        f"{_sql_int('isOriginalTitle')} AS is_original_title FROM title_akas", ()),
    "clean_title_basics": (
        f"SELECT {_sql_text('tconst')} AS tconst, {_TYPE_CASE} AS title_type, "
        f"{_sql_text('primaryTitle')} AS primary_title, {_sql_text('originalTitle')} AS original_title, "
        f"{_sql_int('isAdult')} AS is_adult, {_sql_int('startYear')} AS start_year, "
        f"{_sql_int('endYear')} AS end_year, {_sql_int('runtimeMinutes')} AS runtime_minutes, "
        f"{_sql_text('genres')} AS genres, '{LINK_PREFIX}' || {_sql_text('tconst')} AS title_link "
        f"FROM title_basics WHERE titleType IN ({_KEPT_IN})", ()),
    "title_lines": (
        f"SELECT {_TITLE_LINE_COLS}, {_sql_text('titleType')} AS title_type, primaryTitle AS raw_title "
        f"FROM title_basics", ()),
    "clean_title_crew": (
        f"SELECT {_sql_text('tconst')} AS tconst, {_sql_text('directors')} AS directors, "
        f"{_sql_text('writers')} AS writers FROM title_crew", ()),
    "clean_title_episode": (
        f"SELECT {_sql_text('tconst')} AS tconst, {_sql_text('parentTconst')} AS parent_tconst, "
        f"{_sql_int('seasonNumber')} AS season_number, {_sql_int('episodeNumber')} AS episode_number "
        f"FROM title_episode", ()),
    "principal_lines": (
        f"SELECT {_sql_text('tconst')} AS tconst, {_sql_int('ordering')} AS ordering, "
        f"{_sql_text('nconst')} AS nconst, {_sql_text('category')} AS category, "
        f"{_sql_text('characters')} AS characters FROM title_principals", ()),
    "clean_title_principals": (
        "SELECT * FROM principal_lines WHERE starts_with(category, 'act')", ("principal_lines",)),
    "acting_credits": (
        "SELECT * FROM clean_title_principals WHERE ordering IS NOT NULL", ("clean_title_principals",)),
    "episode_rows": (
        "SELECT DISTINCT * FROM clean_title_episode WHERE regexp_full_match(tconst, 'tt[0-9]+') "
        "AND regexp_full_match(parent_tconst, 'tt[0-9]+')", ("clean_title_episode",)),
    "aka_rows": (
        "SELECT DISTINCT * FROM clean_title_akas WHERE ordering IS NOT NULL "
        "AND regexp_full_match(tconst, 'tt[0-9]+')", ("clean_title_akas",)),
    "clean_title_ratings": (
        f"SELECT {_sql_text('tconst')} AS tconst, {_sql_double(_sql_text('averageRating'))} AS average_rating, "
        f"{_sql_int('numVotes')} AS number_of_votes FROM title_ratings", ()),
    "facts": (
        "SELECT b.tconst, b.title_type, b.primary_title, b.original_title, b.is_adult, b.start_year, "
        "b.end_year, b.runtime_minutes, b.genres, r.average_rating, r.number_of_votes, b.title_link "
        "FROM clean_title_basics b JOIN clean_title_ratings r ON b.tconst = r.tconst",
        ("clean_title_basics", "clean_title_ratings")),
    "fact_tokens": (
        "SELECT tconst, unnest(string_split(genres, ',')) AS genre FROM facts WHERE genres IS NOT NULL",
        ("facts",)),
    "names_by_person": (
        "SELECT nconst, w.primary_name, w.birth_year, w.death_year FROM (SELECT nconst, "
        "arg_min({'primary_name': primary_name, 'birth_year': birth_year, 'death_year': death_year}, "
        + _NAME_KEY + ") AS w FROM clean_name_basics WHERE nconst IS NOT NULL GROUP BY nconst)",
        ("clean_name_basics",)),
    "titles_by_key": (
        "SELECT tconst, w.primary_title, w.start_year FROM (SELECT tconst, "
        "arg_min({'primary_title': primary_title, 'start_year': start_year}, " + _TITLE_KEY + ") AS w "
        "FROM title_lines WHERE tconst IS NOT NULL GROUP BY tconst)", ("title_lines",)),
}


def check_sql(body: str, *ctes: str) -> str:
    """A full DuckDB statement: the named CTEs (and what they read) then ``body``."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in CHECK_CTES[name][1]:
            visit(dep)
        order.append(name)

    for name in ctes:
        visit(name)
    if not order:
        return body
    prefix = "WITH " + ",\n".join(f"{n} AS ({CHECK_CTES[n][0]})" for n in order)
    if body.lstrip()[:5].upper() == "WITH ":
        return prefix + ",\n" + body.lstrip()[5:]
    return prefix + "\n" + body


CLEAN_NAME_BASICS_SQL = check_sql("SELECT * FROM clean_name_basics", "clean_name_basics")
CLEAN_TITLE_AKAS_SQL = check_sql("SELECT * FROM clean_title_akas", "clean_title_akas")
CLEAN_TITLE_BASICS_SQL = check_sql("SELECT * FROM clean_title_basics", "clean_title_basics")
CLEAN_TITLE_CREW_SQL = check_sql("SELECT * FROM clean_title_crew", "clean_title_crew")
CLEAN_TITLE_EPISODE_SQL = check_sql("SELECT * FROM clean_title_episode", "clean_title_episode")
CLEAN_TITLE_PRINCIPALS_SQL = check_sql("SELECT * FROM clean_title_principals", "clean_title_principals")
CLEAN_TITLE_RATINGS_SQL = check_sql("SELECT * FROM clean_title_ratings", "clean_title_ratings")
