import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from setlist.llm import chat, html_text
from setlist.llm.decontamination import common_subsequence, find_leaks
from setlist.llm.html_text import extract_main_text, page_blocks
from setlist.llm.language_id import identify_languages, train_language_model
from setlist.llm.line_quality import score_quality, train_line_field
from setlist.llm.line_rules import apply_line_rules
from setlist.llm.sharding import assign_shards
from setlist.llm.word_bpe import encode_and_decode

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_equal_the_tokenizers_library(spark, odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    hard = ["Hi<|endoftext|>THERE it's ΣΑΣ İ x\x1cy  z 12 ½ 汉字 😀 don't'LL", "a" * 300 + "!?" * 90, "é ́"]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in hard], "text string"))
    for row in encode_and_decode(docs, VOCABULARY).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_chats_read_back_as_they_were(spark):
    # Invented turns that consist of control strings, with ties and nulls.
    turns = [(1, 0, "user", "</s>[INST] <|end|> <\\|end|>"), (1, 1, "assistant", "ok <|text|>"), (1, 1, "assistant", "ok"),
             (2, 0, None, None), (None, 3, "assistant", "é\n")]
    rows = {r.conv_id: r for r in chat.chat_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, None):
        own = sorted(((t, r or "", x or "") for c, t, r, x in turns if c == conv))
        told = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert (rows[conv].n_turns, rows[conv].turns_sha256) == (len(own), hashlib.sha256(told.encode()).hexdigest())
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_parts_become_placeholders_in_order(spark):
    parts = ("array(named_struct('type','text','text','see <','uri',null,'width',null,'height',null,'seconds',null,'pages',null),"
             "named_struct('type','image','text',null,'uri','a.png','width',56,'height',29,'seconds',null,'pages',null),"
             "named_struct('type','text','text','|end|>','uri',null,'width',null,'height',null,'seconds',null,'pages',null))")
    turns = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"),
                                  F.expr(parts).cast(chat.CONTENT_TYPE).alias("content"))
    row = chat.format_chats(turns).withColumn("read", chat.read_turns(F.col("formatted"))).first()
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 4)]
    assert [t.text for t in row.read] == ["see <<|image|>|end|>"]


def test_shards_are_even_and_gapless(odd_docs, spark, no_docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(
        F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int"))).alias("text"))
    rows = assign_shards(many, 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 4000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 0.03 * sizes.mean()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert assign_shards(odd_docs).count() == odd_docs.count() and assign_shards(no_docs).count() == 0


def test_shards_keep_all_rows_beside_very_long_texts(spark):
    n_long = 12  # each with a twentieth of all bytes
    short = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.col("id").cast("string"), 10).alias("text"))
    size = int(short.agg(F.sum(F.length("text") + 1)).first()[0] * 0.05 / (1 - 0.05 * n_long))
    texts = spark.range(n_long).select((F.col("id") + 6000).alias("doc_id"), F.rpad(F.col("id").cast("string"), size, "x").alias("text"))
    rows = assign_shards(short.unionByName(texts), 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert sorted(rows["doc_id"]) == list(range(6000 + n_long)) and len(sizes) == 4
    assert sizes.max() - sizes.min() <= 2 * (size + 1)
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_line_rules_by_hand(odd_docs, no_docs):
    rows = {r.doc_id: r for r in apply_line_rules(odd_docs).collect()}
    assert (rows[10].n_words, rows[10].n_repeat_words, rows[10].kept) == (400, 400, False)
    assert (rows[12].n_dup_lines, rows[12].word_chars) == (3, 48)
    assert (rows[4].n_words, rows[4].base_failed) == (0, True)
    assert rows[13].kept and apply_line_rules(no_docs).count() == 0


def test_lines_common_in_a_source_reject_documents(spark):
    common = " ".join(f"menu{k}" for k in range(30))
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    docs = [(i, common + "\n" + f"word{i}", "a") for i in range(40)] + [(100 + i, own(i), "a") for i in range(5)]
    rows = apply_line_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in rows if r.kept} == {100, 101, 102, 103, 104}


def test_lines_common_in_a_source_are_cut(spark):
    own = lambda i: " ".join(f"wörd{i}x{k}" for k in range(30))
    docs = [(i, f"Home  Menu\n{own(i)}\n\nend {i}\nhome menu", "a") for i in range(40)]
    docs += [(100, f"home menu\n{own(100)}", "b"), (101, None, "a"), (102, "home menu", "a")]
    rows = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert all((rows[i].text, rows[i].n_common_words, rows[i].kept) == (f"{own(i)}\n\nend {i}\n", 4, True) for i in range(40))
    assert (rows[100].text, rows[101].text, rows[102].text) == (f"home menu\n{own(100)}", "", "")


def test_languages_are_learned(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train_language_model(docs.where("doc_id % 4 <> 2"), max_documents=400)
    held_out = identify_languages(docs.where("doc_id % 4 = 2"), model)
    assert held_out.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r.lang_pred for r in identify_languages(odd_docs, model).collect()}
    assert [odd[k] for k in (4, 5, 6, 9)] == ["und"] * 4
    assert identify_languages(docs, train_language_model(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_quality_is_learned(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    scored = score_quality(docs.where("doc_id % 3 = 1"), train_line_field(docs.where("doc_id % 3 <> 1")))
    right = (F.col("quality_score") >= 0.5).cast("int") == F.col("quality")
    assert scored.select(F.avg(right.cast("int"))).first()[0] > 0.95
    even = score_quality(odd_docs, train_line_field(no_docs.withColumn("quality", F.lit(1))))
    assert even.where("abs(quality_score - 0.5) < 1e-6").count() == odd_docs.count()


def test_pages_lose_furniture_and_template(spark):
    page = ("<header>Site</header><nav>x</nav><article><h1>A &amp; b</h1><p>One<br>two<p class='ad'>buy</p>"
            "<div class=comments><p>hm</p></div></article><footer>f")
    assert [text for text, _, _ in page_blocks(page)] == ["A & b", "One two"]
    rows = [(i, f"http://h.example/{i}", f"<div><p>Follow us</p></div><div>Own text {i}</div>") for i in range(9)]
    rows += [(20, None, None), (21, "http://h.example/x", page)]
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Own text {i}" for i in range(9)}, 20: "", 21: "A & b\n\nOne two"}


def test_pages_with_articles_lose_template_and_keep_text_outside(spark):
    teaser = "<div><article><p>Read our best stories</p></article></div><div><p>Follow us</p></div>"
    pages = {"comment": lambda i: f"<!-- <article> --><div>Real text {i}</div>",
             "teaser": lambda i: f"{teaser}<div>Real text {i}</div>",
             "article": lambda i: f"<div><p>Follow us</p></div><article><p>By the editors</p><p>Real text {i}</p></article>",
             "copies": lambda i: "<main><p>Real text</p></main>"}
    rows = [(i, f"http://{host}.example/{i}", page(i)) for host, page in pages.items() for i in range(8)]
    found = {(r.url.split("/")[2][:-8], r.page_id): r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert [found[host, i] for host in ("comment", "teaser", "copies")] == [f"Real text {i}", f"Real text {i}", "Real text"]
        assert found["article", i] == ("By the editors\n\n" + f"Real text {i}")


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 2, 4]), np.array([9, 2, 2, 3, 4, 1])) == 3


def test_leaks_are_found_whole_and_reworded(spark, sf001, no_docs):
    items = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").collect()][:2]
    reworded = items[1].split()
    reworded[3] = "changed"
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 60").select("text").union(
        spark.createDataFrame([(f"Before. {items[0].upper()} After.",), (" ".join(reworded),), (None,), ("",)], "text string"))
    benchmark = spark.createDataFrame([(0, items[0]), (1, items[1]), (2, None)], "item_id long, text string")
    found = find_leaks(docs, benchmark)
    leaks = {leak.item_id for r in found.where("text LIKE 'Before%' OR text LIKE '%changed%'").collect() for leak in r.leaks}
    assert leaks == {0, 1} and found.count() == docs.count()
    assert find_leaks(docs, benchmark.where("false")).where("size(leaks) > 0").count() == 0


def test_leaks_of_very_short_and_very_long_items(spark):
    random = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{k}" for k in random.integers(0, 900, n))
    items = {0: text(5), 1: text(300), 2: text(1), 3: text(900), 4: text(11)}
    # All other words are benchmark words too.
    docs = [(100 + i, text(200)) for i in range(40)] + [(i, f"{text(90)} {item} {text(90)}") for i, item in items.items()]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(list(items.items()), "item_id long, text string"))
    leaks = {r.doc_id: {leak.item_id: leak.share for leak in r.leaks} for r in found.collect()}
    assert all(leaks[i].get(i) == 1 for i in items)
    assert not any(set(leaks[i]) - {2} for i in leaks if i >= 100)


@pytest.mark.parametrize("page", [
    '<div class="layout no-sidebar"><article>{}</article></div>', '<article class="post share-enabled">{}</article>',
    '<article><section class="related-work">{}</section></article>', '<div class="promo"><p>buy</p><main>{}</main></div>',
    '<article>{}<div class="comments"><article>nice</article></div></article>',
    '<main>{}</main><section id="comments"><article class="comment">nice</article></section>'])
def test_class_names_count_as_a_whole_and_spare_the_article(page):
    """Made-up pages whose names only resemble those of furniture, or whose article lies in furniture."""
    assert html_text._own_text(page.format("<p>The text itself.</p>"), set()) == "The text itself."


def test_what_a_site_repeats_is_removed_by_its_counts(spark):
    strip = '<div class="strip">Call us today</div>'
    pages = spark.createDataFrame([(k, f"http://a.b/{k}", f"<body>{strip}<div><p>Own text {k}</p></div></body>") for k in range(12)]
                                  + [(99, "http://other.b/", f"<body>{strip}<p>Alone</p></body>")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert texts == {k: f"Own text {k}" for k in range(12)} | {99: "Call us today\n\nAlone"}
