"""Text operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from titlemart.llm import decontaminate, html_text, mixing, near_duplicates, pii, secrets, shards, toxicity, vector_search, warc
from titlemart.llm.shingles import shingle_sets

DOCS = "doc_id long, text string, source string, lang string, score double"


def rows(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "en", 0.0) for i, t in enumerate(texts)], DOCS)


def words(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_shingles_match_sets_of_word_tuples():
    texts = ["a b c d e f", "A  B c\nd e F", None, "", " \t", "a b", "b a", "x " * 40, "é b c d e f g"]
    for text, found in zip(texts, shingle_sets(pa.array(texts))):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        assert len(found) == (len({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}) if w else 0)


def test_near_duplicates_chain_through_similar_texts(spark):
    texts = [words(100), words(100), words(96, 4), words(96, 8), words(50, 500), None, "", "one two", "ONE two"]
    found = {r[0]: r[2] for r in near_duplicates.near_duplicates(rows(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7}


def test_passages_have_offsets_in_the_original(spark):
    text = f"Ünder way: {words(20).upper()}! end"
    bench = spark.createDataFrame([(1, words(15)), (2, "end"), (3, None)], "item_id long, text string")
    r = decontaminate.find_passages(rows(spark, [text, None]), bench).orderBy("doc_id").collect()
    assert [text[p["start"]:p["end"]] for p in r[0]["passages"]] == [words(15).upper(), "end"]
    assert r[0]["items"] == ["1", "2"] and r[1]["n_words"] == 0
    again = decontaminate.find_passages(rows(spark, [text, None]), bench, largest=20).orderBy("doc_id").collect()
    assert again == r  # several passes find the same


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets([10, 90, 100], [5, 2, 1]) == pytest.approx([30, 340 / 3, 170 / 3])


def test_mix_takes_each_source_near_its_target(spark):
    plan = mixing.mix_plan(rows(spark, [words(50 + i) for i in range(60)] + [None, ""])).toPandas()
    plan["taken"] = [sum(b["words"] for b in bs) for bs in plan["blocks"]]
    assert (plan["taken"] <= 3 * plan["size"]).all()
    for _, part in plan.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 16


def test_mix_keeps_documents_whole(spark):
    texts = [words(100 + 7 * i, 1000 * i) for i in range(60)]
    docs = rows(spark, texts)
    cut = {}
    for r in mixing.mix_documents(docs).collect():
        assert texts[r["doc_id"]].startswith(r["text"])
        cut[r["source"]] = cut.get(r["source"], 0) + (r["text"] != texts[r["doc_id"]])
    assert len(cut) == 4 and max(cut.values()) <= 1


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [words(5 + i % 40, i) for i in range(400)] + ["copy of a text"] * 20 + [None, None, ""]
    r = shards.shard_documents(rows(spark, texts), n_shards=4).toPandas()
    assert r[r.text == "copy of a text"]["shard"].nunique() == 1
    for _, part in r.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    sizes = r.assign(n=r.text.fillna("").str.len() + 1).groupby("shard")["n"].sum()
    assert sizes.max() < 1.03 * sizes.min()


def test_nearest_vectors_match_brute_force(spark):
    v = np.random.default_rng(1).normal(size=(300, 6)).astype("float32")
    v[50:120] = v[50]  # a frequent vector: ties go to smaller ids
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [float("nan")] * 6)],
                                  "vec_id long, embedding array<float>")
    vectors = vector_search.whole_vectors(table)
    got = vector_search.nearest(vectors, vectors.where("id % 50 = 0"), at_once=4).collect()
    x = np.floor(256 * v.astype(float))
    want = {(q, k + 1, i, s) for q in range(0, 300, 50)
            for k, (s, i) in enumerate(sorted(((int(x[q] @ x[i]), i) for i in range(300) if i != q), key=lambda p: (-p[0], p[1]))[:5])}
    assert {tuple(r) for r in got} == want


def test_rows_with_the_id_of_a_query_hide_no_neighbour(spark):
    v = np.random.default_rng(2).integers(-20, 20, (200, 6)).astype(float)
    v[:6] = 90  # six rows of one id, nearer to themselves than any other row
    ids = [0] * 6 + list(range(6, 200))
    vectors = spark.createDataFrame(list(zip(ids, v.tolist())), "id long, v array<double>").coalesce(1)
    got = vector_search.nearest(vectors, vectors.where("id = 0")).collect()
    want = sorted(((int(v[0] @ x), i) for i, x in zip(ids, v) if i), key=lambda p: (-p[0], p[1]))[:5]
    assert [(r["score"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"])] == want


def test_archives_give_back_every_page(spark):
    long = "<p>" + "ä" * 100
    pages = spark.createDataFrame([(3, "http://a/\r\nX: y%", long), (1, None, long), (2, "b", ""), (4, "c", None), (2, "b", "")],
                                  "page_id long, url string, html string")
    got = sorted((r["page_id"], r["payload_bytes"], r["refers_to"], r["url"]) for r in warc.archive_pages(pages).collect())
    assert got == [(1, 203, None, None), (2, 0, None, "b"), (2, 0, None, "b"), (3, 203, 1, "http://a/\r\nX: y%"), (4, 0, None, "c")]


def test_a_damaged_record_is_refused():
    member = next(warc.gzip_members(pa.BufferReader(warc._record(1, "u", "text", None))))
    assert warc.parse_record(member)["payload_digest"] == hashlib.sha256(b"text").hexdigest()
    with pytest.raises(ValueError):
        warc.parse_record(member.replace(b"text\r\n\r\n", b"tExt\r\n\r\n"))


def test_page_text_leaves_out_what_surrounds_the_article():
    page = ("<title>t</title><nav><a href=/>Home</a></nav><div id='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>One"
            "<br>two<p><b>Yes.</p><div class=ad>Buy</div><section class='comments'>Nice</section></article><footer>(c)</footer>")
    tree = html_text.block_tree()
    assert html_text.main_text(page, tree) == "A & B\nOne two\nYes."
    assert html_text.main_text(None, tree) == html_text.main_text("<script>x", tree) == ""


def test_a_teaser_marked_up_as_article_does_not_replace_the_text():
    tree, long = html_text.block_tree(), words(60)
    card = "<article class=card><h3><a href=/x>Another story</a></h3><p>A short teaser.</p><a href=/x>Read more</a></article>"
    page = f"<nav><a href=/>Home</a></nav><main><h1>Bridge closed</h1><p>{long}</p><p>No.</p>{card}</main>{card}"
    assert html_text.main_text(page, tree) == f"Bridge closed\n{long}\nNo."


def test_words_and_links_decide_inside_and_outside_the_article():
    tree, long = html_text.block_tree(), words(60)
    links = "<ul><li><a href=/1>More on bridges</a><li><a href=/2>More on rivers</a><li><a href=/3>All about piers</a></ul>"
    page = f"<p>{words(50)}</p><p>Short line</p><article><h1><a href=/>Bridge</a></h1><p>Today</p><p>{long}</p>{links}</article><p>End</p>"
    assert html_text.main_text(page, tree) == f"{words(50)}\nBridge\nToday\n{long}"


def test_what_is_named_as_something_else_is_never_article():
    tree, long = html_text.block_tree(), words(230)
    comments = "<div id=comments>" + "".join(f"<article class=comment><p>{words(231, 1000 * i)}</p></article>" for i in range(1, 5)) + "</div>"
    terms = f"<footer><p>{words(240, 9000)}</p><p>{words(260, 9500)}</p></footer><div class='cookie-notice'><p>{words(300, 7000)}</p></div>"
    page = f"<body><div class='content with-comments'><article><h1>Bridge</h1><p>{long}</p>{comments}</article></div>{terms}"
    assert html_text.main_text(page, tree) == f"Bridge\n{long}"
    assert html_text.main_text(f"<form><main><h1>Bridge</h1><p>{words(40)}</p></main></form>", tree) == f"Bridge\n{words(40)}"


def test_end_tags_may_be_left_out():
    tree, long = html_text.block_tree(), words(60)
    assert html_text.main_text(f"<table><tr><td class=sidebar>Menu<td><p>{long}</p><p>{words(50, 90)}</p></table>", tree) == f"{long}\n{words(50, 90)}"
    items = f"<article><p>{long}</p><ul><li class=share>Tweet this<li>{words(20)}<li>{words(21)}<ul><li>{words(22)}</ul><li>{words(23)}</ul></article>"
    assert html_text.main_text(items, tree) == "\n".join([long, *(words(n) for n in (20, 21, 22, 23))])
    assert html_text.main_text(f"<article><p>{long} super<wbr>cali</p></article>", tree) == f"{long} supercali"


def test_a_long_table_is_read_in_one_go():
    start = time.process_time()
    assert len(html_text.text_blocks("<table>" + "<tr><td>a<td>b" * 16_000)) == 32_000
    assert time.process_time() - start < 5


def test_shared_examples_are_told_from_live_keys(spark):
    # Invented keys.
    shared, own = "ghp_" + "Example0" * 4, "ghp_" + "Qz7Rk2Lm" * 4
    found = secrets.find_secrets(rows(spark, ["é password = hunter22", f"use {shared}", f"use {shared}", shared, f"my {own}", None]),
                                 owner=None).orderBy("doc_id").collect()
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found]
    assert spans == [[("assign", 2, 21)], [], [], [], [("service", 3, 39)], []]


def test_strict_personal_data():
    # Invented data; 4111111111111111 is a test number of card makers.
    text = "é a@b.c_x@d.e 1.2.3.4 300.1.1.1, 4111 1111-11111111, +1 (555) 010-9999 @x.y"
    assert [(k, text[a:b]) for k, a, b in pii.base_spans(text)] == [
        ("email", "a@b.c"), ("email", "_x@d.e"), ("ip", "1.2.3.4"), ("card", "4111 1111-11111111"), ("phone", "+1 (555) 010-9999")]


def test_lexicon_scores_held_out_and_disguised_texts(spark):
    # Invented words; "grobnik" marks the toxic class.
    rng = np.random.default_rng(3)
    text = lambda bad: " ".join([*(f"{a}{b}" for a, b in rng.choice(list("bdfklmnprst"), (40, 2))), *["grobnik"] * bad, "end"])
    labelled = spark.createDataFrame([(f"{text(i % 2)} u{i}x grobnik" if i % 2 else text(0), i % 2) for i in range(120)], "text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled)
    assert lexicon.score("so gr0bnik he") > 0.3 > lexicon.score(text(0)) and lexicon.score(None) < 0.3


def test_labelled_texts_are_drawn_by_id(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d"), (4, "e"), (5, "f")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 0), (4, None), (5, 0), (9, 1), (None, 1)], "doc_id long, toxic int")
    assert sorted(map(tuple, toxicity.labelled_texts(docs, labels).collect()), key=repr) == [("a", 1), ("c", 0), ("f", 0), (None, 1)]
    assert toxicity.labelled_texts(docs, labels, other_texts=1).where("toxic = 0").count() == 1


def test_every_shard_gets_a_fair_part_of_each_source(spark):
    docs = rows(spark, [words(200 + i % 7) for i in range(600)])
    plan = mixing.mix_plan(docs, n_shards=8).select("source", "taken").collect()
    got = np.zeros((8, 4))
    for r in plan:
        for shard, n in r["taken"].items():
            got[shard, [None, "s0", "s1", "s2"].index(r["source"])] += n
    assert got.sum(axis=1).max() < 1.1 * got.sum(axis=1).min()
    assert got.min() > 0  # each shard has words of each source


def test_a_mix_of_ten_trillion_words_can_be_planned():
    sizes = [4 * 10**12, 4 * 10**12, 2 * 10**12, 5_000]
    for size, (target, length, n, quota, until) in zip(sizes, mixing.block_plan(sizes, (5, 2, 1), 16, 0)):
        assert until[-1] == quota and abs(quota * length - target) <= 0.01 * target and n * length >= size


def plain_components(texts):
    """For each text the first one that links reach, by comparing all pairs of shingle sets."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("block", [500, 7])
def test_near_duplicates_match_all_pairs(spark, block):
    rng, texts = np.random.default_rng(5), [None, "", "a b", "A b", "b a"]
    for base in range(12):
        words_ = [f"w{x}" for x in rng.integers(0, 400, 20 + 12 * base)]
        for _ in range(3 + 4 * base):  # copies with more and more words exchanged, dropped or added
            words_ = list(words_)
            for at in rng.integers(0, len(words_) - 1, rng.integers(0, 3)):
                words_[at:at + rng.integers(0, 2)] = [f"x{rng.integers(0, 99)}"]
            texts.append(" ".join(words_))
    texts += ["one common line of words " * 3 + words(9, 50 * i) for i in range(40)]
    sizes, group = plain_components(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(rows(spark, texts), block=block).collect()}
    assert got == {i: (sizes[i], group[i]) for i in range(len(texts))} and 20 < len(set(group)) < len(texts) - 100
