"""Tables at fixed places: table ``name`` of destination ``dest`` lies in
``<dest>/<name>``, and any later session finds it there.

Every write makes a new version, a folder beside the earlier ones, and the
newest complete version is the table. So a reader finds the old rows or the new
ones, never a part, also when a write was stopped midway. When a version is
complete, the earlier ones that this process wrote are removed. Those of other
processes are left alone: ``old_copies`` counts them, and the storage's
retention rule clears them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from titlemart.sources.sinks import publish_files, source_dir, spread

_written: set[str] = set()  # versions that this process wrote and has not removed


def _place(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as Hadoop knows them."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _remove_own(spark: SparkSession, version: str) -> None:
    if version in _written:
        fs, place = _place(spark, version)
        fs.delete(place, True)
        _written.discard(version)


def _versions(spark: SparkSession, dest: str, name: str) -> dict[int, bool]:
    """The stored versions of a table by number, and whether each is complete."""
    fs, place = _place(spark, f"{dest}/{name}")
    folders = [s.getPath() for s in fs.listStatus(place)] if fs.exists(place) else []
    return {int(f.getName().removeprefix("version=")): fs.exists(_place(spark, f"{f}/_SUCCESS")[1])
            for f in folders if f.getName().startswith("version=")}


def write_table(df: DataFrame, dest: str, name: str, files: int | None = None, publish_as: str | None = None,
                compression: str | None = None) -> str:
    """Replace a table and return the folder of its new version. ``files`` bounds
    the number of files; ``publish_as`` names a catalog table to point at the rows.
    ``compression`` is Parquet's codec, by default the session's. ``df`` may read the table itself."""
    spark, version = df.sparkSession, f"{dest}/{name}/version={time.time_ns()}"
    earlier = [v for v in _written if v.startswith(f"{dest}/{name}/version=")]
    _written.add(version)
    try:
        spread(df, files).write.parquet(version, compression=compression)
    except Exception:
        _remove_own(spark, version)
        raise
    if publish_as:
        publish_files(spark, publish_as, version)
    for v in earlier:
        _remove_own(spark, v)
    return version


def table_path(spark: SparkSession, dest: str, name: str) -> str | None:
    """The folder that holds the table's rows; None if there is no complete version."""
    complete = [v for v, whole in _versions(spark, dest, name).items() if whole]
    return f"{dest}/{name}/version={max(complete)}" if complete else None


def read_table(spark: SparkSession, dest: str, name: str) -> DataFrame:
    path = table_path(spark, dest, name)
    if path is None:
        raise FileNotFoundError(f"no table {name} in {dest}")
    return spark.read.parquet(path)


def old_copies(spark: SparkSession, dest: str, name: str) -> int:
    """How many earlier or unfinished versions of the table are still stored."""
    versions = _versions(spark, dest, name)
    return len(versions) - any(versions.values())


def is_newer_than(spark: SparkSession, dest: str, name: str, *sources: str) -> bool:
    """Whether the table exists and was written after all ``sources`` changed."""
    complete = [v for v, whole in _versions(spark, dest, name).items() if whole]
    if not complete:
        return False
    changed = [fs.getFileStatus(place).getModificationTime() for fs, place in (_place(spark, s) for s in sources)]
    return max(complete) // 1_000_000 > max(changed)


def tables_dir(spark: SparkSession, base_dir: str) -> str:
    """The destination that the jobs over the dumps in ``base_dir`` share."""
    return source_dir(spark, "tables", base_dir)
