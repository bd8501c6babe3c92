"""The operators of this subpackage applied to whole tables.

Each job takes (spark, base_dir), where base_dir holds the tables as
``<name>.parquet``, and returns the operator's result in a compact form: ids,
counts and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemart.llm import (decontaminate, divergence, html_text, language_id, manifest, mixing, near_duplicates, pii, secrets, shards,
                           toxicity, vector_search, warc)
from titlemart.llm.stored import stored


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives and read back: payload size and
    digest, and for repeated payloads the page that holds the first copy."""
    return warc.archive_pages(_table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard (of 8) and place in it, balanced by bytes,
    tokens and rows, with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    # Only these few numbers of a document move, not its text.
    row = F.struct("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                   F.lit("bytes").alias("law"))
    rows = _table(spark, base_dir, "documents").select(row.alias("row"), *shards.measures("doc_id", "text"))
    return shards.shard_rows(rows).select("row.*", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document consists of passages from benchmark items."""
    found = decontaminate.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"),
                                        keep=["doc_id"])
    return found.select("doc_id", "n_words", decontaminate.n_hit().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes, in all and for each output shard."""
    plan = mixing.mix_plan(_table(spark, base_dir, "documents"), keep=["doc_id"])
    return plan.select("doc_id", "size", "source_size", "target", F.aggregate(F.map_values("taken"), F.lit(0).cast("long"), lambda n, w: n + w)
                       .alias("taken"), F.map_entries("taken").alias("shard_words"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every 50th vector, by inner product."""
    vectors = vector_search.whole_vectors(_table(spark, base_dir, "embeddings"))
    return vector_search.nearest(vectors, vectors.where(F.col("id") % 50 == 0))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, with how many are shared examples or look live."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in secrets.BASE),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_shared"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = pii.find_personal_data(_table(spark, base_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE))
    return found.select("doc_id", *(of_kind(k).alias(f"n_{k}") for k in pii.BASE),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def is_held_out():
    """A quarter of the documents, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_lexicon(docs: DataFrame, base_dir: str) -> toxicity.Lexicon:
    """The lexicon learned from the labels of documents that are not held out."""
    labels = _table(docs.sparkSession, base_dir, "labels").where(~is_held_out())
    return toxicity.learn_lexicon(stored(toxicity.labelled_texts(docs, labels), "labelled-texts"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_lexicon(docs, base_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learn_languages(language_id.known_texts(docs.where(~is_held_out())))
    return language_id.tell_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A manifest of the documents, with a proof for each. A fifth of them are
    checked with their text in lower case, so that the proof must fail."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    leaf = lambda text: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    is_changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = stored(_table(spark, base_dir, "documents").select(
        # NULL comes before all names.
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", leaf(F.col("text")).alias("digest"),
        F.when(is_changed, leaf(F.translate("text", capitals, capitals.lower()))).alias("changed")), "manifest-digests")
    proved = manifest.prove(leaves, ["doc_id", "digest"])
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        manifest.folded(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the word shares of a language's sources lie apart, and the words
    that each source uses more than its language does."""
    return divergence.audit(_table(spark, base_dir, "documents"))
