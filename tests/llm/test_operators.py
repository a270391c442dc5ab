"""The text operators against plain-Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from deedflow.llm import chat, curriculum, decontamination, importance, jaccard_join, page_text, personal_data, quality_rules, sharding, url_filter
from deedflow.session import run_dir
from deedflow.sources.tables import read_table

from . import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents():
    """Invented texts: prose, near and exact copies, and odd rows. All of it is made up for the tests."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 160))) for _ in range(60)]
    for i in range(12):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), None, "", " \n\t ", "one", "one", "a b c " * 40, "x" * 50_000, "line\nline\nline two",
              "mail a.b@c.de, 1.2.3.4, 999.1.1.1, +1 (555) 010-0199, 4111 1111 1111 1111", "é ü 😀 ok@x.y"]
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", 0) for i, t in enumerate(texts)]
    return rows + [(None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, documents):
    return spark.createDataFrame(documents, SCHEMA)


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_near_duplicates(spark, docs, documents):
    got = rows_of(jaccard_join.near_duplicates(docs.where("doc_id is not null"), run_dir(spark, "t")), "doc_id", "n_shingles", "component_id")
    assert got == Counter(brute.components([(r[0], r[1]) for r in documents if r[0] is not None]))


def test_one_document_of_each_group_stays(spark, docs, documents):
    twice = docs.unionByName(docs.where("doc_id = 5"))
    kept = jaccard_join.drop_near_duplicates(twice, run_dir(spark, "t"))
    assert kept.columns == docs.columns
    want = Counter(i for i, _, smallest in brute.components([(r[0], r[1]) for r in documents if r[0] is not None]) if i == smallest)
    assert Counter(r.doc_id for r in kept.where("doc_id is not null").collect()) == want


def test_exact_copies_are_compared_once(spark):
    text = " ".join(f"w{i}" for i in range(60))
    copies = spark.range(0, 200, 1, 8).selectExpr("id AS doc_id", f"IF(id = 7, '{text} more', '{text}') AS text")
    out = run_dir(spark, "t")
    assert rows_of(jaccard_join.near_duplicates(copies, out), "component_id") == {(0,): 200}
    assert spark.read.parquet(f"{out}/sets").count() == 2


@pytest.mark.parametrize("text", ["two words", "three short words"])
def test_short_text_alone(spark, text):
    alone = spark.createDataFrame([(1, text)], "doc_id long, text string").coalesce(1)
    assert rows_of(jaccard_join.near_duplicates(alone, run_dir(spark, "t")), "doc_id", "n_shingles", "component_id") == {(1, 1, 1): 1}


def test_contamination(spark, docs, documents):
    items = [(1, " ".join(documents[8][1].split()[:30])), (2, documents[9][1]), (3, "one"), (4, None), (5, "unseen words only")]
    got = decontamination.with_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), run_dir(spark, "t"))
    want = Counter((r[0], *brute.contamination(r[1], items)) for r in documents)
    assert rows_of(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_quality_measurements(docs, documents):
    got = rows_of(quality_rules.rule_ledger(docs), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == Counter((r[0], *brute.quality(r[1])) for r in documents)


def test_ablations_count_stored_bits(docs):
    ledger = quality_rules.rule_ledger(docs)
    report = {r.rule: r for r in quality_rules.ablations(ledger, "base").collect()}
    assert report["few_words"].failed == ledger.where("n_words < 50").count()
    assert report["few_words"].failed_only_this == ledger.where("n_words < 50 and 100 * n_repeat_words <= 50 * n_words").count()


def test_personal_data_formats(docs, documents, spark):
    got = personal_data.find_personal_data(docs, run_dir(spark, "t")).collect()
    want = Counter((r[0], ",".join("%s:%d:%d" % s for s in brute.personal_data(r[1]))) for r in documents)
    assert Counter((r.doc_id, ",".join(s for s in r.spans.split(",") if not s.startswith("secret"))) for r in got) == want
    assert Counter((r.doc_id, r.base_sha256) for r in got) == Counter((i, sha256(spans.encode()).hexdigest()) for i, spans in want.elements())


def test_named_secrets_are_found(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents").where("text rlike '(?i)token = '")
    got = {r.doc_id: r.spans.split(",") for r in personal_data.find_personal_data(docs, run_dir(spark, "t")).collect()}
    want = [(r.doc_id, f"secret:{m.start(1)}:{m.end(1)}") for r in docs.collect() for m in re.finditer('(?i)token = "([0-9a-f]{40})"', r.text)]
    assert len(want) > 100 and sum(span in got[i] for i, span in want) >= 0.9 * len(want)


def learned(spark, texts):
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), run_dir(spark, "t"))
    return {r.doc_id: r.spans for r in found.collect()}


def test_contexts_find_unseen_identifiers(spark):
    """Made-up phone numbers: those after "tel:" teach the pattern that finds a short one."""
    texts = [f"write {i} tel: +1555010{i:04d} now" for i in range(8)] + ["or tel: 555-0199 today", "room 555-0199 today", None, "", "tel:"]
    spans = learned(spark, texts)
    assert spans[8] == "phone:8:16" and spans[9] == spans[10] == spans[11] == spans[12] == ""


def test_learned_values_teach_further_patterns(spark):
    """Made-up numbers: "tel:" makes short numbers known, and these teach "dial extension"."""
    texts = [f"tel: +1555010{i:04d}" for i in range(9)] + [f"tel: 555-01{i}" for i in range(10, 14)]
    spans = learned(spark, texts + [f"dial extension 555-01{i}" for i in range(10, 14)] + ["dial extension 555-0177"])
    assert spans[17] == "phone:15:23"


def test_brackets_and_everyday_words_teach_nothing(spark):
    """Made-up addresses in brackets and after everyday words."""
    texts = [f"ask (a{i}@x.example) or the b{i}@x.example" for i in range(4)] + ["the end of the day in the town"] * 5 + ["born (1999) ( 1999 the 1999"]
    assert learned(spark, texts)[9] == ""


def test_mix_meets_targets(spark, docs, documents):
    rows = curriculum.mix_sources(docs, run_dir(spark, "t")).collect()
    assert len(rows) == len(documents)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size
        assert [x.moment for x in r.reads] == sorted(x.moment for x in r.reads) and all(0 <= x.moment <= 1 for x in r.reads)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6 * sum(target.values()) + 1e-6


def test_shards(spark, docs, documents):
    rows = sharding.assign_shards(docs, 5, run_dir(spark, "t")).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert len(rows) == len(documents) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_jump_hash_spreads_evenly():
    counts = np.bincount(sharding.jump_hash(np.arange(100_000), 10), minlength=10)
    assert counts.min() > 9_500 and counts.max() < 10_500


def test_chat_round_trip(spark):
    """Made-up chat events, with control strings that a text may hold."""
    for text in ["<|im_end|>", "<\\|im_end|>", "</s>[INST] ok [/INST]", "a < b [c]", ""]:
        assert chat.read_turn(chat.render("user", text)[0]) == ("user", text)
    events = [(1, 0, 0, "start", "user", None), (1, 0, 1, "delta", "user", "he"), (1, 0, 2, "delta", "user", "llo"),
              (1, 1, 0, "start", "assistant", None), (1, 1, 1, "delta", "assistant", "bad"), (1, 1, 2, "regenerate", "assistant", None),
              (1, 1, 3, "delta", "assistant", "</s>"), (1, 0, 3, "edit", "user", "hi"), (None, 0, 0, "start", None, None)]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    turns = chat.format_conversations(log)
    assert [chat.read_turn(r.rendered) for r in turns.where("conv_id = 1").orderBy("message").collect()] == [("user", "hi"), ("assistant", "</s>")]
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.transcript_digests(turns).collect()} == {1: (2, 4), None: (1, 0)}


def test_url_rules(spark):
    urls = {"http://example.com/en/1": "block", "https://www.Example.com/en/": "allow", "http://a.net/es/x": "block", "http://a.net/es": "allow",
            "http://notexample.com/en/1": "allow", "no scheme": "allow", None: "allow", "http://x.net": "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.RULES)).collect()}
    assert got == dict(enumerate(urls.values()))


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><article><h1>Head &amp; tail</h1><p>one\n two<br>three<p>four <b>five</b></p>"
            "<script>x()</script></article><div class='comments'><p>me too</p></div><footer>f</footer></body></html>")
    pages = spark.createDataFrame([(1, "http://h.example/1", page), (2, None, None), (3, "http://h.example/2", page[:-60]), (4, "x", "")],
                                  "page_id long, url string, html string")
    want = "Head & tail\none two three\nfour five"
    assert {r.page_id: r.text for r in page_text.extract_pages(pages, run_dir(spark, "t")).collect()} == {1: want, 2: "", 3: want, 4: ""}


def test_pages_without_article_elements(spark):
    """Made-up pages, one of them captured on two days: what one page alone holds is text, what different pages share is not."""
    page = "<div class='top'>Site name</div><div class='date'>day {}</div><div {}><p>Story {}</p></div>"
    captures = [(1, 1, "id='post-1'"), (2, 2, "id='post-2'"), (3, 3, "class='special'"), (3, 4, "class='special'")]
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page.format(day, mark, i)) for i, day, mark in captures],
                                  "page_id long, url string, html string")
    got = rows_of(page_text.extract_pages(pages, run_dir(spark, "t")), "page_id", "text")
    assert got == {(1, "day 1\nStory 1"): 1, (2, "day 2\nStory 2"): 1, (3, "day 3\nStory 3"): 1, (3, "day 4\nStory 3"): 1}


def test_page_without_article_on_a_host_with_articles(spark):
    """Made-up pages."""
    page = "<div class='top'>Site name</div><{0}><p>Long enough story {1}</p></{0}>"
    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page.format("div" if i == 3 else "article", i)) for i in range(4)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages, run_dir(spark, "t")).collect()}
    assert got == {i: f"Long enough story {i}" for i in range(4)}


def test_selection_leaves_out_unlike_documents(spark):
    """Made-up prose and junk: held-out prose passes, junk does not."""
    rng = random.Random(3)
    prose = [" ".join(rng.choices(["sun", "rain", "wind", "snow", "field", "river"], k=80)) for _ in range(160)]
    junk = [" ".join(w + "###" for w in rng.choices(["buy", "now", "win"], k=80)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(prose + junk + [None])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in importance.resample(docs, labels, run_dir(spark, "t")).where("kept").collect()}
    assert len(kept & set(range(160))) >= 155 and not kept & set(range(160, 201))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_join.near_duplicates(none, run_dir(spark, "t")).count() == 0
    assert decontamination.with_contamination(none, items, run_dir(spark, "t")).count() == 0
    assert curriculum.mix_sources(none, run_dir(spark, "t")).count() == 0
    assert sharding.assign_shards(none, 3, run_dir(spark, "t")).count() == 0
    assert personal_data.find_personal_data(none, run_dir(spark, "t")).count() == 0
