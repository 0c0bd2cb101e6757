"""Toxicity, benchmark leaks, URL rules, page texts and pseudonyms."""

from __future__ import annotations

import random

import numpy as np
import pytest

from boostlens.llm.decontamination import drop_leaks, find_leaks
from boostlens.llm.pseudonyms import Permutation, luhn_digit, pseudonymise, replace_personal_data
from boostlens.llm.site_tree import extract_main_text, style_tree, text_blocks
from boostlens.llm.toxicity import drop_toxic, fit_ordinal, fit_severity, score_severity
from boostlens.llm.url_rules import judge_urls

from .frames import documents, odd_documents, words

QUESTION = ("A train leaves the station in Paris at 9 and travels 120 km before it stops, then it travels "
            "another 80 km to reach Lyon; how long is the whole way?")


def test_severity_on_held_out_texts(spark):
    # Made-up insults mark the toxic texts.
    pick = random.Random(3)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [words(40, i) + "".join(f" {w}" for w in pick.sample(["zonk", "blarg", "fnord"], 1 + i % 3)) * bad
             for i, bad in enumerate(toxic)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 300], "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    scored = {r.doc_id: r for r in score_severity(docs, model).collect()}
    assert np.mean([scored[i].toxic == toxic[i] for i in range(300, 400)]) > 0.97
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    assert scored[302 + 2].severity > scored[301].severity
    kept = drop_toxic(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {i for i, r in scored.items() if not r.toxic}
    assert score_severity(odd_documents(spark), model).where("toxic").count() == 0
    assert score_severity(docs.limit(0), model).count() == 0


def test_severity_without_usable_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    assert score_severity(docs, fit_severity(docs, labels)).where("toxic").count() == 0


def test_ordinal_fit_orders_grades():
    rng = np.random.default_rng(0)
    features = rng.random((600, 3)) < 0.5
    grades = np.clip(features[:, 0] + features[:, 1].astype(int), 0, 2)
    rows, columns = np.nonzero(features)
    weights, thresholds = fit_ordinal(rows, columns, grades, 3)
    assert weights[0] > 2 and weights[1] > 2 and abs(weights[2]) < 1 and thresholds[0] < thresholds[1]


@pytest.mark.parametrize(("change", "found"), [
    ({}, True), ({"120": "45", "80": "7", "Paris": "Rome", "Lyon": "Turin"}, True),
    ({"km": "miles"}, True), ({"train": "ship", "travels": "sails", "reach": "see", "station": "port", "long": "far"}, False)])
def test_questions_with_other_values(spark, change, found):
    text = QUESTION
    for old, new in change.items():
        text = text.replace(old, new)
    docs = documents(spark, [words(50, 1), words(50, 2) + ", " + text + " " + words(50, 3)])
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, "")], "item_id long, text string")
    leaks = find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in leaks] == [(1, 7)] * found
    kept = drop_leaks(docs, items)
    assert kept.schema == docs.schema and kept.count() == 2 - found


def test_values_must_be_replaced_consistently(spark):
    item = "one box holds 5 red balls and 5 blue balls so that 5 red balls and 5 blue balls are there"
    docs = documents(spark, [item.replace("5", "8"), "one box holds 1 red balls and 2 blue balls so that 3 red balls and 4 blue balls are there"])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [0]


def test_names_at_the_start_of_sentences(spark):
    item = "Tom has 5 apples. Tom gives 3 apples to Anna. How many apples does Tom have now?"
    only_first = "Tom has 5 apples and gives 3 of them away. How many apples are left?"
    capital = "What is the capital of France?"
    docs = documents(spark, [item.replace("Tom", "Jack"), only_first.replace("Tom", "Jack"), "Paris is the capital of France."])
    items = spark.createDataFrame([(1, item), (2, only_first), (3, capital)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.covered) for r in find_leaks(docs, items).collect()) == [(0, 1, 1.0), (1, 2, 1.0)]


def test_short_items(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Compute the sum of all odd numbers")], "item_id long, text string")
    docs = documents(spark, [words(20, 1) + " who wrote Hamlet? " + words(20, 2), "Who wrote Faust?", "Who wrote Hamlet?",
                             words(9, 3) + ", Compute the sum of all odd numbers " + words(9, 4)])
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(0, 1), (2, 1), (3, 2)]


def test_windows_scattered_over_a_document_are_no_leak(spark):
    item = words(40, 11).split()
    scattered = " ".join(" ".join(item[i:i + 5]) + " " + words(300, 500 + i) for i in range(36))
    close = " ".join([*item[:20], "and", "so", *item[20:]])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = find_leaks(documents(spark, [scattered, words(100, 12) + " " + close]), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]


def test_leaks_of_odd_rows(spark):
    items = spark.createDataFrame([(1, "same row again and again")], "item_id long, text string")
    docs = odd_documents(spark)
    assert [r.doc_id for r in find_leaks(docs, items).collect()] == [7]
    assert drop_leaks(docs, items).count() == 8
    assert find_leaks(docs.limit(0), items).count() == 0 and drop_leaks(docs, items.limit(0)).count() == 10


def test_url_rules_against_every_rule(spark):
    rules = [("net", "/", "block"), ("b.net", "/x", "allow"), ("b.net", "/x/y", "block"), ("a.b.net", "/", "allow"), ("org", "/é", "block")]
    hosts = ["net", "b.net", "a.b.net", "c.a.b.net", "xb.net", "org", "www.org", "com", "", "..", "B.NET"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x", "/x/y?q=/", "/x/z#f", "/é/1", "?x")] + [None, "b.net/x", "", "http://net/"]
    pages = spark.createDataFrame(list(enumerate([*urls, urls[0]])) + [(0, urls[0])], "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 2
    for r in found:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith(f".{h}")) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), r
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><li>Menu</nav><div class='ad box'>Buy"
            "</div><div class=tagline>Always the same line</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text<br>on"
            "<p>Second<script>var t='</p>'</script></article><div id='comments'><p>I disagree</p></div><footer>End</footer>")
    pages = [(i, f"http://one.org/{i}", page.replace("Second", f"Second {i}").replace("Title", f"Title {i}")) for i in range(12)]
    pages += [(50, None, None), (51, "http://x.org", ""), (52, "http://x.org", "plain < text &lt;b&gt;"), (52, "http://x.org", "plain < text &lt;b&gt;")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = extract_main_text(df).collect()
    assert [r.text for r in found if r.page_id == 3] == ["Title 3 & more\nFirst bold text on\nSecond 3"]
    assert sorted(r.text for r in found if r.page_id >= 50) == ["", "", "plain < text <b>", "plain < text <b>"]
    tree = {r.node: r.importance for r in style_tree(df.selectExpr("'h' host", "coalesce(html, '') html")).collect()}
    assert tree["html/body/div.tagline"] == 0 and tree["html/body/article/p"] == 1
    assert extract_main_text(df.limit(0)).count() == 0


def test_class_names_that_only_contain_template_words():
    page = ("<body class='single no-sidebar'><main class=menu><article class='post social'><div class='entry-header'><h1>Title</h1></div>"
            "<div class=header>By Jo</div><p>Text</p><div class='box sidebar'>More</div></article></main><div class=header>Site</div>")
    assert [text for _, text, unwanted in text_blocks(page) if not unwanted] == ["Title", "By Jo", "Text"]


def test_left_out_closing_tags_of_the_head():
    for start in ("<html><head><meta charset=utf-8><title>T</title><body><p>Text", "<head><link rel=x><div><p>Text</div>",
                  "<head><script>x</script><p>Text", "<head><title>T</title><b>Text</b>"):
        assert [text for _, text, unwanted in text_blocks(start) if not unwanted] == ["Text"]


def test_compound_class_names():
    def kept(name):
        return [text for _, text, unwanted in text_blocks(f"<body><div class='{name}'>Text</div>") if not unwanted]
    for name in ("comment-list", "cookie-banner", "site-header", "post-comments", "comment_2", "widget-area", "top-menu"):
        assert kept(name) == []
    for name in ("no-sidebar", "entry-header", "has-comments", "search-results", "main-content", "adoption", "post-12"):
        assert kept(name) == ["Text"]


@pytest.mark.parametrize("element", ["article", "div"])
def test_articles_stay_where_most_pages_are_copies(spark, element):
    def page(i):
        text = f"Own text of page {i} that no other page has" if i < 5 else "The same text on nearly every page here"
        return (i, "http://one.org", f"<html><body><!-- ad {i} --><div class=tagline>Same line</div><{element} class=post>"
                f"<h2>Ingredients</h2><p>{text}</p></{element}><div class=seen>{i}</div></body></html>")
    found = extract_main_text(spark.createDataFrame([page(i) for i in range(100)], "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert "Ingredients\nOwn text of page 3 that no other page has" in texts[3]
    assert "Ingredients\nThe same text" in texts[50]


# Made-up personal data.
PERSONAL = ("Call +1 (555) 123-4567 or mail jo.doe7@mail.example.com, card 4111 1111 1111 1111, born 1987-02-28, from 10.20.30.40, "
            "account DE89 3704 0044 0532 0130 00, password=hunter2hunter2")


def test_pseudonyms_can_be_undone_and_keep_their_format():
    permutation = Permutation(b"k" * 32)
    new, kinds = replace_personal_data(PERSONAL, permutation)
    assert kinds == ["phone", "email", "card", "date", "ip", "iban", "secret"]
    assert replace_personal_data(new, permutation, undo=True) == (PERSONAL, kinds)
    assert not set(PERSONAL.replace(",", "").split()[2:]) & {"123-4567", "4111"} & set(new.split())
    assert replace_personal_data("on 2026-02-30 and 300.1.1.1, version 2.0", permutation)[1] == []


# The card numbers are made up for the test.
@pytest.mark.parametrize("text", [
    "4111 1111 1111 1111 12/27", "4111 1111 1111 1111 123", "12 4111 1111 1111 1111", "2024 4111 1111 1111 1111 7",
    "7 3782 822463 10005 12/27", "4111111111111111 123", "4111 1111 1111 1111 5500 0000 0000 0004", "4111 1111 1111 1111 12/05/2024"])
def test_cards_next_to_other_numbers(text):
    for key in range(40):
        permutation = Permutation(bytes([key]) * 32)
        new, kinds = replace_personal_data(text, permutation)
        assert "card" in kinds and "1111 1111" not in new and "1111 7" not in new and "822463 10005" not in new and "05/2024" not in new
        assert replace_personal_data(new, permutation, undo=True) == (text, kinds)


def test_a_card_has_one_pseudonym_wherever_it_stands():
    # The card numbers are made up for the test; their last digits make them valid.
    permutation, pick = Permutation(b"c" * 32), random.Random(4)
    for _ in range(2000):
        plain = "4" + "".join(pick.choice("0123456789") for _ in range(14))
        card = plain + luhn_digit(plain)
        card = " ".join(card[i:i + 4] for i in range(0, 16, 4))
        alone = replace_personal_data(card, permutation)[0]
        for before, after in (("", f" {pick.randint(100, 999)}"), (f"{pick.randint(1, 2999)} ", ""), ("", " 12/27")):
            assert replace_personal_data(before + card + after, permutation)[0] == before + alone + after


# The account numbers are made up for the test.
@pytest.mark.parametrize("after", ["", " EUR 20", " 12 May", " BIC GENODE", " 2024", " X"])
@pytest.mark.parametrize("account", ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89370400440532013000"])
def test_account_numbers_before_other_words(account, after):
    permutation = Permutation(b"a" * 32)
    alone, kinds = replace_personal_data(account, permutation)
    assert kinds == ["iban"] and alone[5:] != account[5:]
    new, kinds = replace_personal_data(f"to {account}{after}", permutation)
    assert (new, kinds) == (f"to {alone}{after}", ["iban"])
    assert replace_personal_data(new, permutation, undo=True)[0] == f"to {account}{after}"


# The phone numbers are made up for the test.
@pytest.mark.parametrize("number", ["+14155550123", "+1 4155550123", "+33 1 23 45 67 89", "01 23 45 67 89", "+41 79 123 45 67",
                                    "079 123 45 67", "012 34 56 78", "+1 (555) 123-4567", "555-123-4567"])
def test_phone_formats(number):
    for key in range(20):
        permutation = Permutation(bytes([key]) * 32)
        new, kinds = replace_personal_data(f"call {number} now", permutation)
        assert kinds == ["phone"] and number[-5:] not in new
        assert replace_personal_data(new, permutation, undo=True) == (f"call {number} now", kinds)


def test_permutation_is_one_to_one():
    permutation = Permutation(b"other key")
    for size in (1, 2, 7, 100, 1000):
        assert sorted(permutation.apply(i, size, "x") for i in range(size)) == list(range(size))


def test_pseudonyms_link_documents(spark):
    docs = documents(spark, [f"a {PERSONAL} b", f"c {PERSONAL}", None, ""])
    rows = pseudonymise(docs, "secret").orderBy("doc_id").collect()
    assert rows[0].text[2:-2] == rows[1].text[2:] != PERSONAL
    assert [(r.text, r.replaced) for r in rows[2:]] == [(None, []), ("", [])]
    assert pseudonymise(odd_documents(spark), "secret").count() == 10 and pseudonymise(docs.limit(0), "secret").count() == 0
