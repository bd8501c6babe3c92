"""The daily refresh end to end: from gzip TSV dumps as the catalogue
publishes them, twice over the same files, and with a failing load.
"""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from titlemart.plans.feed import incremental_facts_upsert
from titlemart.sources.dumps import DUMPS, read_dump_tsv
from titlemart.sources.tables import read_table


def _export_tsv(spark, parquet_dir, tsv_dir):
    """Write each Parquet dump as a gzip TSV with a header, as published."""
    for name, spec in DUMPS.items():
        rows = spark.read.parquet(f"{parquet_dir}/{name}.parquet").select(*spec.columns).collect()
        path = os.path.join(tsv_dir, f"{name.replace('_', '.')}.tsv.gz")
        with gzip.open(path, "wt", encoding="utf-8", newline="\n") as f:
            f.write("\t".join(spec.columns) + "\n")
            for r in rows:
                # A NULL field (a cut-short line) is written as an empty field.
                f.write("\t".join("" if v is None else v for v in r) + "\n")


def test_lines_of_one_compressed_file_go_to_many_tasks(spark, tmp_path):
    path = tmp_path / "title.crew.tsv.gz"
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("tconst\tdirectors\twriters\n\n \t\n" + "".join(f"tt{i}\tnm{i}\n" for i in range(8000)) + "tconst\tdirectors\twriters\textra\n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        crew = read_dump_tsv(spark, str(tmp_path), "title_crew")
        assert crew.select(F.spark_partition_id()).distinct().count() > 1
        # A filter on a field runs in these tasks too, not while the file is unpacked.
        plan = crew.where("directors = 'nm7'")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("nm7") < plan.index("RepartitionByExpression")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, crew.where("writers IS NOT NULL OR directors = 'nm7'").collect())) == [
        ("tconst", "directors", "writers"), ("tt7", "nm7", None)]
    assert crew.count() == 8001


def test_command_line_refresh(spark, data_root, capsys):
    from titlemart.__main__ import main
    out = tempfile.mkdtemp(prefix="refresh-cli-")
    assert main(["refresh", "--raw-dir", f"{data_root}/sf0.001", "--out-dir", out, "--no-publish"]) == 0
    lines = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(lines) == {"name_basics", "title_akas", "title_basics", "title_crew", "title_episode",
                          "title_principals", "title_ratings", "facts_movies", "dim_genres"}
    assert int(lines["facts_movies"]) == spark.read.parquet(os.path.join(out, "facts_movies")).count()


def test_merging_the_feed_twice_changes_nothing(spark, data_root):
    base = f"{data_root}/odd"
    first = sorted(map(str, incremental_facts_upsert(spark, base).collect()))
    earlier = spark.table("facts_movies").inputFiles()
    assert sorted(map(str, incremental_facts_upsert(spark, base).collect())) == first
    assert spark.table("facts_movies").inputFiles() != earlier
