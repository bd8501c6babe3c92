"""The catalogue's seven daily dumps and the daily ratings feed.

Each dump has a fixed column list. Every raw field is text; the cleaners in
``titlemart.plans.clean`` parse the numeric ones. Dumps can be read from
Parquet copies (the default) or from the tab-separated files the catalogue
publishes, plain or gzip.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Dump:
    name: str
    columns: tuple[str, ...]
    int_columns: tuple[str, ...] = ()
    double_columns: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.int_columns or c in self.double_columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


# Raw column lists of the seven dumps, in file order, and their numeric fields.
DUMPS: dict[str, Dump] = {
    d.name: d
    for d in (
        Dump("name_basics",
             ("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"),
             int_columns=("birthYear", "deathYear")),
        Dump("title_akas",
             ("titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"),
             int_columns=("ordering", "isOriginalTitle")),
        Dump("title_basics",
             ("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
              "runtimeMinutes", "genres"),
             int_columns=("isAdult", "startYear", "endYear", "runtimeMinutes")),
        Dump("title_crew", ("tconst", "directors", "writers")),
        Dump("title_episode",
             ("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
             int_columns=("seasonNumber", "episodeNumber")),
        Dump("title_principals",
             ("tconst", "ordering", "nconst", "category", "job", "characters"),
             int_columns=("ordering",)),
        Dump("title_ratings",
             ("tconst", "averageRating", "numVotes"),
             int_columns=("numVotes",), double_columns=("averageRating",)),
    )
}

DUMP_NAMES: tuple[str, ...] = tuple(DUMPS)

# The daily ratings feed: one row per changed ratings line per daily dump.
FEED_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType(), True),
    T.StructField("tconst", T.StringType(), True),
    T.StructField("averageRating", T.StringType(), True),
    T.StructField("numVotes", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])
FEED_NAME = "ratings_daily"


def dump_spec(name: str) -> Dump:
    """The spec of a dump; an unknown name raises before anything is read."""
    try:
        return DUMPS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {', '.join(DUMP_NAMES)}") from None


def dump_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_dump(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A dump's Parquet copy ``<base_dir>/<name>.parquet`` with its fixed columns, as text."""
    spec = dump_spec(name)
    return spark.read.schema(spec.schema).parquet(dump_path(base_dir, name)).select(*spec.columns)


def read_dump_tsv(spark: SparkSession, path: str, name: str, quote: str = "") -> DataFrame:
    """A dump in the catalogue's tab-separated form (a file, glob or folder;
    gzip is read transparently). Fields bind by position, the header line is
    skipped, and every field stays text, the ``\\N`` marker included, so the
    same cleaning rules apply as for the Parquet copies. ``quote=''`` keeps
    quote characters as literal text.
    """
    spec = dump_spec(name)
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    if quote or not files or not all(f.endswith(".gz") for f in files):
        return read_tsv(spark, path, spec.schema, quote=quote)
    return _split_lines(reduce(DataFrame.union, (_gzip_lines(spark, f) for f in files)), spec.columns)


def _gzip_lines(spark: SparkSession, file: str) -> DataFrame:
    """The lines of one gzip file but its header, and each line's number. A single task reads
    the file from its start, so the header is the first line that it numbers."""
    return (spark.read.text(file).where("value <> ''")
            .withColumn("_line", F.monotonically_increasing_id()).where("_line > 0"))


def _split_lines(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Lines as text columns, without blank ones. Only one task can unpack a gzip file, so it deals the
    lines out in runs of a thousand, and many tasks split them and do what follows."""
    # Fields come out of explode, as Spark would else move a later filter on them back to the one task.
    fields = F.explode(F.array(F.split("value", "\t"))).alias("fields")
    return (lines.repartition(F.floor(F.col("_line") / 1000)).select(fields)
            .where(F.array_join("fields", "").rlike(r"[^\x00-\x20]"))
            .select(*(F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns))))


def tsv_path(base_dir: str, name: str) -> str:
    """Where a dump's tab-separated files sit: ``title.basics.tsv.gz`` style
    names (plain or gzip) in ``base_dir``.
    """
    return f"{base_dir.rstrip('/')}/{name.replace('_', '.')}.tsv*"


def read_dataset(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """A named dump from ``path``: Parquet copies (``<path>/<name>.parquet``)
    or the catalogue's tab-separated files (``fmt='tsv'``, ``path`` a folder).
    An unknown name raises before anything is read.
    """
    dump_spec(name)
    if fmt == "parquet":
        return read_dump(spark, path, name)
    if fmt == "tsv":
        return read_dump_tsv(spark, tsv_path(path, name), name)
    raise ValueError(f"unknown dump format {fmt!r}")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, quote: str = "") -> DataFrame:
    """Typed tab-separated scan with a header line; fields bind by position.
    A field that does not parse as its declared type becomes NULL, short
    lines are padded with NULL and extra fields are dropped.
    """
    return (spark.read
            .options(sep="\t", header=True, quote=quote, escape="", mode="PERMISSIVE")
            .schema(schema)
            .csv(path))


def read_tsv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Untyped tab-separated scan: names from the header, every field text,
    ``\\N`` left as text.
    """
    return spark.read.options(sep="\t", header=True, quote="", escape="").csv(path)


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings feed ``<base_dir>/ratings_daily.parquet``."""
    return spark.read.schema(FEED_SCHEMA).parquet(dump_path(base_dir, FEED_NAME))
