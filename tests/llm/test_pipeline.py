"""Each stage of the corpus pipeline, and the whole, on made-up tables: repeated rows, NULLs, no rows, and extra
columns with names that the stages use themselves."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BENCH = " ".join(f"question{i}" for i in range(20))


def made_up_text(i, n=60):
    rng = np.random.default_rng(i)
    return " ".join("".join(rng.choice(list("abcdefghiklmnoprstu"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    # "grobnik" is an invented word that marks toxic texts.
    texts = {i: made_up_text(i) + (f" grobnik {made_up_text(i + 900, 3)} grobnik" if i < 60 else "") for i in range(260)}
    texts |= {300: texts[100], 301: texts[100] + " end", 302: BENCH + " " + made_up_text(302, 20), 303: None, 304: "", 305: None}
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None if t is None else len(t)) for i, t in texts.items()] + [(None, "a row without an id", None, "s0", 3)]
    docs = spark.createDataFrame(rows, COLUMNS)
    clashing = ("_name", "_source", "_key", "_group", "_text", "_set", "_at", "_bucket", "size", "score", "words", "items", "row", "doc", "component_id")
    docs.withColumns({c: docs["n_chars"] for c in clashing}).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", BENCH), ("b2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_every_stage_keeps_clean_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, everything = dict(pipeline.STAGES), set(ids(docs))
    found = {name: stages[name](spark, docs, folder) for name in stages}
    for name, result in found.items():
        assert result.columns[:len(docs.columns)] == docs.columns, name
    left = set(ids(found["toxicity"]))
    assert everything - left <= set(range(60)) and len(everything - left) > 50
    assert everything - set(ids(found["near duplicates"])) == {300, 301}
    assert everything - set(ids(found["benchmark decontamination"])) == {302}
    assert set(ids(found["source mix"])) <= everything - {303, 304, 305}  # texts without words give none
    assert ids(found["sharding"]) == ids(docs)


def test_the_pipeline_as_a_whole(spark, folder):
    out = pipeline.run(spark, folder).collect()
    assert {"doc_id", "shard", "slot", "_name"} <= set(out[0].asDict()) and not {r["doc_id"] for r in out} & {300, 301, 302}
    for shard in {r["shard"] for r in out}:
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_no_rows_give_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
