"""Similarity jobs: near-duplicate primary titles by MinHash, and for every
rated movie the five movies with the most similar cast.

MinHash signatures and bands are built with built-in hash and array
functions, so no row leaves the JVM. Candidates are pairs that share a band;
every reported pair carries its exact Jaccard similarity.

Cast similarity is exact. Pairs sharing a performer are found by joining
credits on the performer, but a performer in a large share of movies would
make that join quadratic. Such heavy performers are handled apart: each
movie's set of heavy performers is its signature, and for every signature
only its k+1 smallest-cast movies can enter anyone's top k through heavy
performers alone, so only those are offered as candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.functions.text import word_tokens
from titlemart.operators.pairs import member_pairs
from titlemart.operators.ranking import top_n_per_group
from titlemart.plans.clean import acting_credits, check_sql, load_clean
from titlemart.plans.marts import facts_from_dumps
from titlemart.sources.sinks import materialized

# MinHash banding: BANDS bands of ROWS hashes each. A pair with Jaccard J
# becomes a candidate with probability 1 - (1 - J**ROWS)**BANDS.
BANDS = 12
ROWS = 5
MIN_JACCARD = 0.6
MIN_WORDS = 3
# Keys with equal word sets that travel in one row, and rows of a band that meet in one task.
COPIES_TOGETHER = 500
BAND_SPLIT_ABOVE = 2_000

TOP_K = 5
# Performers credited in more movies than this are treated as heavy.
HEAVY_DEGREE = 200


def _jaccard(a: str, b: str) -> F.Column:
    """The Jaccard similarity of two arrays without repeated values."""
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    union = F.size(F.col(a)) + F.size(F.col(b)) - inter
    return inter.cast("double") / union.cast("double")


def title_word_sets(titles: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(tconst, words): the union of word sets of a key's primary titles,
    for keys with at least ``min_words`` words. Repeated rows change nothing.
    """
    words = titles.where(F.col("tconst").isNotNull()).select("tconst", F.array_distinct(word_tokens("primary_title")).alias("words"))
    return (words.groupBy("tconst").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("words")))).alias("words"))
            .where(F.size("words") >= max(min_words, 1)))


def _least_hash(words: str, seed: str) -> F.Column:
    # The function has one parameter: Spark would pass a word's place as a second one.
    return F.array_min(F.transform(words, lambda w: F.xxhash64(F.concat(F.lit(seed), w))))


def _copies_together(sets: DataFrame, most: int) -> DataFrame:
    """(words, keys): keys with equal word sets in one row, or in several rows of about
    ``most`` keys each where there are more."""
    parts = (sets.groupBy("words").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
             .select("words", F.ceil(F.col("_n") / F.lit(most)).alias("_parts")))
    part = F.pmod(F.xxhash64("tconst"), F.coalesce("_parts", F.lit(1)))
    return (sets.join(parts, "words", "left").groupBy("words", part.alias("_part"))
            .agg(F.array_sort(F.collect_list("tconst")).alias("keys")).select("words", "keys"))


def minhash_pairs(sets: DataFrame, bands: int = BANDS, rows: int = ROWS,
                  min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """(tconst_a, tconst_b, jaccard) for pairs whose word sets share a MinHash
    band and reach ``min_jaccard`` exactly.

    Keys with identical word sets travel together, so copies enter each band
    once. Everything that a pair needs is in the band's rows: similarity is
    tested where two rows meet, only similar pairs leave the join, and they
    need no further join. A pair that shares several bands comes from the first.
    """
    # Hash function i is xxhash64 of "i:" + word: distinct inputs per function
    # keep the functions' orders independent (varying only the seed does not).
    sig = [_least_hash("words", f"{i}:") for i in range(bands * rows)]
    # A band's number is part of its hash, so hashes of different bands differ.
    hashes = F.array(*[F.xxhash64(F.lit(b), *sig[b * rows:(b + 1) * rows]) for b in range(bands)])
    # One bit per word. Two sets differ in at least as many words as their bits differ in places,
    # which rules out most dissimilar pairs before their words are compared.
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))
    bits = F.aggregate("words", F.lit(0).cast("long"), lambda found, w: found.bitwiseOR(bit(w)))
    groups = materialized(_copies_together(sets, COPIES_TOGETHER).withColumns({"hashes": hashes, "bits": bits}), "title-bands")
    entry = F.struct(F.col("keys")[0].alias("first"), "bits", F.size("words").alias("n"), "keys", "words", F.slice("hashes", 1, F.col("_band")).alias("earlier"))
    banded = groups.select("*", F.posexplode("hashes").alias("_band", "band")).select("band", entry.alias("entry"))
    jaccard = _jaccard("a.words", "b.words")
    size, differing = F.col("a.n") + F.col("b.n"), F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    similar = (member_pairs(banded, "band", "entry", BAND_SPLIT_ABOVE)
               .where((size - differing) / (size + differing) >= min_jaccard)
               .where((jaccard >= min_jaccard) & ~F.arrays_overlap("a.earlier", "b.earlier"))
               .select(F.col("a.keys").alias("ka"), F.col("b.keys").alias("kb"), jaccard.alias("jaccard")))
    across = (similar.select(F.explode("ka").alias("ta"), "kb", "jaccard").select("ta", F.explode("kb").alias("tb"), "jaccard")
              .select(F.least("ta", "tb").alias("tconst_a"), F.greatest("ta", "tb").alias("tconst_b"), "jaccard"))
    copies = (groups.where(F.size("keys") > 1).select(F.posexplode("keys").alias("_i", "tconst_a"), "keys")
              .select("tconst_a", F.explode(F.slice("keys", F.col("_i") + 2, F.size("keys"))).alias("tconst_b"), F.lit(1.0).alias("jaccard")))
    return across.unionByName(copies)


def cast_topk(cast: DataFrame, k: int = TOP_K, heavy_degree: int = HEAVY_DEGREE) -> DataFrame:
    """(tconst, rank, other_tconst, jaccard): per movie the ``k`` movies with
    the highest Jaccard similarity of cast sets (ties by key), among movies
    sharing at least one performer. ``cast`` holds distinct (tconst, nconst).
    """
    sizes = cast.groupBy("tconst").agg(F.count(F.lit(1)).alias("size"))
    degree = cast.groupBy("nconst").agg(F.count(F.lit(1)).alias("deg"))
    heavy = degree.where(F.col("deg") > heavy_degree).select("nconst")
    light = cast.join(heavy, "nconst", "left_anti")
    heavy_sets = (cast.join(heavy, "nconst", "left_semi")
                  .groupBy("tconst").agg(F.array_sort(F.collect_list("nconst")).alias("hs")))
    info = sizes.join(heavy_sets, "tconst", "left").select(
        "tconst", "size", F.coalesce("hs", F.array().cast("array<string>")).alias("hs"))

    # Pairs sharing a light performer: exact overlap = light + heavy shared.
    la, lb = light.alias("la"), light.alias("lb")
    light_pairs = (la.join(lb, (F.col("la.nconst") == F.col("lb.nconst")) & (F.col("la.tconst") != F.col("lb.tconst")))
                   .groupBy(F.col("la.tconst").alias("a"), F.col("lb.tconst").alias("b"))
                   .agg(F.count(F.lit(1)).alias("shared")))
    ia = info.select(F.col("tconst").alias("a"), F.col("size").alias("size_a"), F.col("hs").alias("hs_a"))
    ib = info.select(F.col("tconst").alias("b"), F.col("size").alias("size_b"), F.col("hs").alias("hs_b"))
    inter = F.col("shared") + F.size(F.array_intersect("hs_a", "hs_b"))
    scored_light = (light_pairs.join(ia, "a").join(ib, "b")
                    .select("a", "b", (inter / (F.col("size_a") + F.col("size_b") - inter)).cast("double")
                            .alias("jaccard")))

    # Pairs sharing only heavy performers: per signature, the k + 1 movies
    # with the smallest casts are the only ones that can rank.
    signed = info.where(F.size("hs") > 0)
    best_of_sig = top_n_per_group(signed.select(F.col("hs").alias("sig"), F.col("tconst").alias("b"),
                                                F.col("size").alias("size_b")),
                                  ["sig"], [F.col("size_b").asc(), F.col("b").asc()], k + 1, "_r")
    sig_members = best_of_sig.select("sig").distinct().select("sig", F.explode("sig").alias("nconst"))
    movie_heavy = signed.select(F.col("tconst").alias("a"), F.col("size").alias("size_a"), "hs",
                                F.explode("hs").alias("nconst"))
    offered = (movie_heavy.join(sig_members, "nconst").select("a", "size_a", "hs", "sig").distinct()
               .join(best_of_sig, "sig").where(F.col("a") != F.col("b")))
    hi = F.size(F.array_intersect("hs", "sig"))
    scored_heavy = offered.select("a", "b", (hi / (F.col("size_a") + F.col("size_b") - hi)).cast("double")
                                  .alias("jaccard"))

    best = (scored_light.unionByName(scored_heavy)
            .groupBy("a", "b").agg(F.max("jaccard").alias("jaccard")))
    return (top_n_per_group(best, ["a"], [F.col("jaccard").desc(), F.col("b").asc()], k)
            .select(F.col("a").alias("tconst"), "rank", F.col("b").alias("other_tconst"), "jaccard"))


# Jobs over the dumps, as (spark, base_dir) -> DataFrame.

def similar_titles_minhash(spark: SparkSession, base_dir: str) -> DataFrame:
    return minhash_pairs(title_word_sets(load_clean(spark, base_dir, "title_basics")))


def movie_casts(spark: SparkSession, base_dir: str) -> DataFrame:
    movies = facts_from_dumps(spark, base_dir).where(F.col("title_type") == "Movie").select("tconst").distinct()
    credits = acting_credits(spark, base_dir).where(F.col("nconst").isNotNull()).select("tconst", "nconst")
    return credits.join(movies, "tconst", "left_semi").distinct()


def title_similarity_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return cast_topk(movie_casts(spark, base_dir))


# Check SQL (DuckDB) for the cast similarity job: every pair, brute force.

TITLE_SIMILARITY_TOPK_SQL = check_sql(
    """WITH m AS (SELECT DISTINCT tconst FROM facts WHERE title_type = 'Movie'),
c AS (SELECT DISTINCT a.tconst, a.nconst FROM acting_credits a JOIN m ON a.tconst = m.tconst
      WHERE a.nconst IS NOT NULL),
s AS (SELECT tconst, COUNT(*) AS size FROM c GROUP BY tconst),
p AS (SELECT x.tconst AS a, y.tconst AS b, COUNT(*) AS inter FROM c x JOIN c y
      ON x.nconst = y.nconst AND x.tconst <> y.tconst GROUP BY x.tconst, y.tconst),
j AS (SELECT p.a, p.b, CAST(p.inter AS DOUBLE) / (sa.size + sb.size - p.inter) AS jaccard
      FROM p JOIN s sa ON p.a = sa.tconst JOIN s sb ON p.b = sb.tconst),
r AS (SELECT a, b, jaccard, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b) AS rank FROM j)
SELECT a AS tconst, CAST(rank AS INTEGER) AS rank, b AS other_tconst, jaccard FROM r WHERE rank <= 5""",
    "facts", "acting_credits")
