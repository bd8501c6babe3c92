"""Secrets in texts, told from widely copied examples by who uses them.

Candidates come from patterns. For each candidate value the whole corpus is
asked how many repositories and owners hold it: a key that many owners share is
an example from some manual, one that a single owner uses looks live. All of
it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlemart.llm.stored import stored
from titlemart.operators.lookup import join_by_key

# Kind: pattern, the group that holds the value, least length of the value. A match with a shorter value is dropped.
BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Formats that services give their keys. Only owner-specific ones count as secrets.
SERVICE = {"service": (r"\b(?:gh[oprsu]_|github_pat_|glpat-|sk_live_|rk_live_|xox[abprs]-|AIza|npm_|hf_)[A-Za-z0-9_-]{16,}", 0, 20)}
KINDS = [*BASE, *SERVICE]
SHARED_BY = 3


def pattern_matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches of a pattern in a text, leftmost and without overlaps, in
    order: rank of the kind, characters since the match before, characters of the
    match, and a digest of the value, NULL if that is too short."""
    p = F.lit(pattern)
    hits = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, p, F.lit(0)).alias("hit"),
                        F.regexp_extract_all(text, p, F.lit(group)).alias("value"))
    # The last gap has no match after it.
    found = F.transform(F.filter(hits, lambda x: x["hit"].isNotNull()), lambda x: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("length"),
        F.when(F.length(x["value"]) >= least, F.sha2(x["value"], 256)).alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<rank: int, gap: int, length: int, value: string>>"))


def find_secrets(docs: DataFrame, text: str = "text", owner: Column | None = None, repository: Column | None = None,
                 keep: tuple[str, ...] = ("doc_id",), shared_by: int = SHARED_BY) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``secrets``: an array of (start,
    rank, kind, end, live, owners, repositories) in order of start and kind.

    ``live`` says that fewer than ``shared_by`` owners hold the value. Keys in
    a service's own format are listed only if live, all other kinds always.
    NULL and empty texts have none. Rows with a NULL owner count as one owner.
    """
    owner = F.col("source") if owner is None else owner
    repository = F.concat_ws("/", "source", "lang") if repository is None else repository
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("_row"), owner.cast("string").alias("_owner"),
        repository.cast("string").alias("_repository"), *keep,
        F.concat(*(pattern_matches(whole, k, *p) for k, p in (BASE | SERVICE).items())).alias("_found")), "secrets")
    # A match ends where all gaps and matches up to it end.
    so_far = Window.partitionBy("_row", "rank").orderBy("_nth").rowsBetween(Window.unboundedPreceding, 0)
    spans = (rows.select("_row", "_owner", "_repository", F.posexplode("_found").alias("_nth", "_match"))
             .select("_row", "_owner", "_repository", "_nth", "_match.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")).where("value IS NOT NULL")
             .select("_row", "_owner", "_repository", (F.col("end") - F.col("length")).alias("start"), "rank",
                     F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1).alias("kind"), "end", F.col("value").alias("_value")))
    known = F.coalesce("_owner", F.lit(""))
    # One row for each value and repository first, so that a value copied a million times is counted where it lies.
    used = (spans.select("_value", known.alias("_owner"), F.coalesce("_repository", F.lit("")).alias("_repository")).distinct()
            .groupBy("_value", "_owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("_value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    judged = join_by_key(spans, used, "_value").withColumn("live", F.col("owners") < shared_by)
    listed = (judged.where(F.col("live") | F.col("kind").isin(*BASE)).groupBy("_row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "live", "owners", "repositories")))
                   .alias("secrets")))
    return rows.join(listed, "_row", "left").select(*keep, F.coalesce("secrets", F.array().cast(listed.schema["secrets"].dataType))
                                                    .alias("secrets"))
