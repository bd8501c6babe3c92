"""Physical plans: filters and column pruning reach the Parquet scan, top-n
work stays partial, and no Python runs where built-ins suffice.
"""

from titlemart.plans import marts, people, reports
from titlemart.plans.clean import load_clean


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_filter_and_pruning_reach_the_scan(spark, sf_dir):
    plan = _plan(load_clean(spark, sf_dir, "title_basics").select("tconst", "title_type"))
    assert "PushedFilters: [In(titleType" in plan
    assert "ReadSchema: struct<tconst:string,titleType:string>" in plan


def test_acting_prefix_reaches_the_scan(spark, sf_dir):
    plan = _plan(load_clean(spark, sf_dir, "title_principals"))
    assert "StringStartsWith(category,act)" in plan
    assert "job" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_genre_mart_never_joins_rows_to_rows(spark, sf_dir):
    facts = marts.facts_from_dumps(spark, sf_dir)
    plan = _plan(marts.genre_counts(facts))
    # The only join is the one that builds the facts.
    assert plan.count("Join") == 1


def test_longest_title_is_a_top_one_sort(spark, sf_dir):
    plan = _plan(reports.report_longest_title(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_top_per_genre_cuts_groups_before_the_shuffle(spark, sf_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.top_rated_per_genre(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_cached_edge_layout_is_not_reshuffled(spark):
    from pyspark.sql import functions as F

    from titlemart.operators.graph import _laid_out
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.range(5000).select((F.col("id") % 300).cast("string").alias("src"),
                                         (F.col("id") % 211).cast("string").alias("dst"))
        out = _laid_out(edges, "src", parts)
        ranks = edges.select("src").distinct().withColumn("rank", F.lit(1.0)).repartition(parts, "src")
        step = (out.join(ranks, "src").groupBy(F.col("dst").alias("src")).agg(F.sum("rank").alias("rank")))
        chained = out.join(step, "src").groupBy("dst").agg(F.sum("rank").alias("rank"))
        chained.write.format("noop").mode("overwrite").save()
        plan = _plan(chained)
        assert plan.count("InMemoryTableScan") >= 2
        for line, above in zip(plan.split("\n")[1:], plan.split("\n")):
            if "InMemoryTableScan" in line:
                assert "ENSURE_REQUIREMENTS" not in above
        out.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
