"""Approximate statistics and sampling: vote percentiles, distinct people
per title type, and a stratified random sample of titles.

Each is one pass with mergeable sketches (Greenwald-Khanna summaries for
percentiles, HyperLogLog++ for distinct counts) or a per-row Bernoulli draw,
so none of them gathers a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.parse import nullify_marker
from titlemart.plans.clean import KEPT_TITLE_TYPES, load_clean, principal_lines
from titlemart.plans.marts import facts_from_dumps
from titlemart.sources.dumps import read_dump

# Sketch settings: percentile accuracy (relative rank error about 1/accuracy)
# and the HyperLogLog relative standard deviation (0.7%, so a 3% error bound
# is four standard errors away).
PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.007

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20_260_101


def vote_percentiles(facts: DataFrame) -> DataFrame:
    """Per title type: fact rows with votes, and approximate 50th, 90th and
    99th percentiles of votes.
    """
    p = F.percentile_approx("number_of_votes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (facts.where(F.col("number_of_votes").isNotNull())
            .groupBy("title_type").agg(F.count(F.lit(1)).alias("rows"), p.alias("p"))
            .select("title_type", "rows", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p90"), F.col("p")[2].cast("int").alias("p99")))


def people_per_type(lines: DataFrame, raw_titles: DataFrame) -> DataFrame:
    """Per raw title type of the credited title (the smallest type text among
    its title lines; NULL when none or missing): exact credit lines and an
    approximate count of distinct people.
    """
    types = (raw_titles.select("tconst", nullify_marker("titleType").alias("t"))
             .where(F.col("tconst").isNotNull())
             .groupBy("tconst").agg(F.min("t").alias("title_type")))
    return (lines.join(types, "tconst", "left")
            .groupBy("title_type")
            .agg(F.count(F.lit(1)).alias("credits"),
                 F.approx_count_distinct("nconst", DISTINCT_RSD).alias("people")))


def stratified_sample(titles: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row kept independently with probability ``fraction`` within its
    title type (one stratum per kept type). The draw is a hash of the seed, the
    row and, for repeated rows, the copy's number, so the same seed and rows give
    the same sample however they are split into files and tasks.
    """
    of_kept_type = titles.where(F.col("title_type").isin(list(KEPT_TITLE_TYPES.values())))
    numbered = (of_kept_type.groupBy(*titles.columns).agg(F.count(F.lit(1)).alias("_copies"))
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *titles.columns, "_copy"), F.lit(1_000_000_000))
    return numbered.where(draw < F.lit(fraction * 1_000_000_000)).select(*titles.columns)


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def votes_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return vote_percentiles(facts_from_dumps(spark, base_dir))


def distinct_people_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = principal_lines(read_dump(spark, base_dir, "title_principals")).where(F.col("ordering").isNotNull())
    return people_per_type(lines, read_dump(spark, base_dir, "title_basics"))


def stratified_title_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_sample(load_clean(spark, base_dir, "title_basics"))
