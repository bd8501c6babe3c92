"""Learning jobs on the fact table with Spark MLlib: k-means clusters of
titles and a rating model scored on a held-out set.

Features come only from catalogue fields — type, years, runtime, adult flag
and genres — never from ratings, votes or keys (the clusters add rating and
votes, as they describe titles rather than predict them). Genres become a
binary bag of tokens; missing numbers are imputed with training means.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.text import split_list
from titlemart.plans.marts import facts_from_dumps
from titlemart.sources.sinks import materialized

CLUSTERS = 8
SEED = 7


def _genre_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("genre_tokens", F.coalesce(split_list("genres"), F.array().cast("array<string>")))


def _with_values(rows: DataFrame, columns: list[str]) -> list[str]:
    """The columns that have a value in some row; others have no mean to fill in."""
    counts = rows.agg(*[F.count(c).alias(c) for c in columns]).first()
    return [c for c in columns if counts[c]]


def cluster_titles(facts: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """(tconst, title_type, cluster, features) for every fact row,
    clustering scaled year, runtime, rating, log votes and genre tokens with
    k-means.
    """
    rows = (_genre_tokens(facts)
            .withColumn("start", F.col("start_year").cast("double"))
            .withColumn("runtime", F.col("runtime_minutes").cast("double"))
            .withColumn("rating", F.col("average_rating"))
            .withColumn("log_votes", F.log1p(F.greatest(F.col("number_of_votes"), F.lit(0)).cast("double"))))
    numeric = _with_values(rows, ["start", "runtime", "rating", "log_votes"])
    stages = [
        Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="median"),
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=[f"{c}_f" for c in numeric] + ["genre_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(rows)
    return model.transform(rows).select("tconst", "title_type", F.col("cluster").cast("int").alias("cluster"),
                                        "features")


def is_test_key(c: str = "tconst") -> F.Column:
    """Held-out rows: keys ending in the digit 0 or 5."""
    return F.substring(F.col(c), -1, 1).isin("0", "5")


def rating_model(facts: DataFrame, seed: int = SEED) -> DataFrame:
    """Train gradient-boosted trees on rows whose key does not end in 0 or 5
    and score those that do: (tconst, actual, predicted).
    """
    labelled = (_genre_tokens(facts.where(F.col("average_rating").isNotNull()))
                .withColumn("title_type_s", F.coalesce("title_type", F.lit("?")))
                .withColumn("start", F.col("start_year").cast("double"))
                .withColumn("end", F.col("end_year").cast("double"))
                .withColumn("runtime", F.col("runtime_minutes").cast("double"))
                .withColumn("adult", F.coalesce(F.col("is_adult") == 1, F.lit(False)).cast("double"))
                .withColumn("has_end", F.col("end_year").isNotNull().cast("double"))
                .withColumn("has_runtime", F.col("runtime_minutes").isNotNull().cast("double"))
                .withColumn("genre_count", F.size("genre_tokens").cast("double")))
    train = labelled.where(~is_test_key())
    test = labelled.where(is_test_key())
    numeric = _with_values(train, ["start", "end", "runtime"])
    stages = [
        Imputer(inputCols=numeric, outputCols=[f"{c}_f" for c in numeric], strategy="mean"),
        StringIndexer(inputCol="title_type_s", outputCol="type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_ix"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=[f"{c}_f" for c in numeric] + ["adult", "has_end", "has_runtime", "genre_count",
                                                                 "type_vec", "genre_vec"],
                        outputCol="features", handleInvalid="keep"),
        GBTRegressor(featuresCol="features", labelCol="average_rating", maxIter=30, maxDepth=4, stepSize=0.1,
                     subsamplingRate=0.8, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select("tconst", F.col("average_rating").alias("actual"),
                                        F.col("prediction").cast("double").alias("predicted"))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def title_clusters_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_titles(materialized(facts_from_dumps(spark, base_dir), "facts-to-learn")).drop("features")


def rating_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_model(materialized(facts_from_dumps(spark, base_dir), "facts-to-learn"))
