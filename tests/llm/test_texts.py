"""Language, toxicity, page text, URL rules and SentencePiece samples."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from recaudo.llm import language, page_text, pieces, queries, toxic, url_rules
from tests.llm.texts import ROWS, SCHEMA


@pytest.mark.parametrize(("html", "text"), [
    ("<p>a<p>b<div>c</div>", "a\n\nb\n\nc"),
    ("<ul><li>x<li>y<ol><li>z</ol></ul>t", "- x\n- y\n  1. z\n\nt"),
    ("<table><tr><td>a<td>bbb<tr><td>cccc<td>d</table>", "a     bbb\ncccc  d"),
    ("<p hidden>no</p><p style='display:none'>no<b>x</b></p>yes<script>if(a<b)</script> &amp; <b>bold</b>!", "yes & bold!"),
    ("a<b", "a<b"), ("", ""), ("<!-- x", ""), ("<a title='x>y'>l</a>", "l"),
])
def test_page_text(html, text):
    assert page_text.render(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ('<article title="Ten hidden beaches">a</article>', "a"), ('<div class="nav hidden md:flex">a</div>', "a"),
    ("<p data-style='display:none'>a</p>", "a"), ('<p title="style=display:none">a</p>', "a"), ("<p style='display:none;display:block'>a</p>", "a"),
    ("<p class=x Hidden>no</p>a", "a"), ('<p hidden="">no</p>a', "a"), ("<p style=display:none>no</p>a", "a"), ('<p STYLE="color:red; Visibility: hidden">no</p>a', "a"),
])
def test_only_hiding_attributes_hide(html, text):
    assert page_text.render(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<head><title>t</title><h1>Hi</h1><p>text", "Hi\n\ntext"), ("<html><head>\n<meta charset=utf-8>\n<title>t</title>\ntext <b>b</b>", "text b"),
    ("<head><noscript><img src=x></noscript><template><p>no</template><style>p{}</style></head>a", "a"), ("<head> <title>t</title> <body>a", "a"),
])
def test_content_ends_an_open_head(html, text):
    assert page_text.render(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<a title=Bob's>Bob's page</a> b", "Bob's page b"), ('<p class="x"">a</p><p class="y">b</p>', "a\n\nb"), ('<p "x>a</p><p title="y">b</p>', "a\n\nb"),
    ("<a href=x='y>z</a>'>", "z'>"), ('<a title = "x>y" b>l</a>', "l"), ("<a title='x>y'/>l", "l"), ('<a title="x>l', "l"), ("</p title='>'>a", "a"),
])
def test_tags_end_where_browsers_end_them(html, text):
    assert page_text.render(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("so <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math> holds", "so x=2 holds"),
    ("<math><mtable><mtr><mtd><mn>1</mn></mtd><mtd><mn>0</mn></mtd></mtr><mtr><mtd><mn>0</mn></mtd><mtd><mn>1</mn></mtd></mtr></mtable></math>", "1 0\n0 1"),
    ("<svg><title>no</title><defs><text>no</text></defs><desc>no</desc><text>North</text><text>South</text></svg>", "North\nSouth"),
    ("<svg><title/><defs/><style/><g display='none'><text>no</text></g><text>a</text></svg>b", "a\nb"), ("<svg/>a<desc>b</desc>", "ab"),
    ("<svg><defs><path d='M0 0'><p>a<script>'</p>'</script>b", "ab"), ("<p>a<svg><foreignObject><div>b</div></foreignObject></svg>c", "a\nb\nc"),
    ("<select><option>a<option selected>b<option>c</select>", "b"), ("in <select><option disabled>a</option><option>b</option><option>c</select> d", "in b d"),
    ("<select multiple><option>a<option>b</select>", "a\nb"), ("<select hidden><option>a</select>b", "b"), ("<table><tr><td><select><option>a<option>b</select><td>c</table>", "a  c"),
])
def test_formulas_drawings_and_choices_are_visible(html, text):
    assert page_text.render(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<span><div style='display:none'>SECRET</span>b</div>c", "c"), ("<b><p>one</b> two</p>", "one two"), ("<b><i>x</b>y", "xy"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>", "yes"),
    ("<div style='display:none'>no <b style='visibility:visible'>no</b></div>yes", "yes"),
])
def test_misnested_and_invisible_elements(html, text):
    assert page_text.render(html) == text


def test_cells_over_several_columns():
    rows = "<tr><td colspan=2>a long heading<td>c<tr><td>1<td>22222222222222<td>3"
    assert page_text.render(f"<table>{rows}</table>") == "a long heading     c\n1  22222222222222  3"


def test_long_cells_and_stray_tags_stay_cheap():
    long = "word " * 100_000
    page = "<table>" + f"<tr><td>{long}<td>end" + "<tr><td>a<td>b" * 10_000 + "</table>"
    text = page_text.render(page)
    assert len(text) < 5 * len(page) and text.split() == ["word"] * 100_000 + ["end"] + ["a", "b"] * 10_000
    assert page_text.render("<div>" * 8000 + "</section>" * 8000 + "x") == "x"


@pytest.mark.parametrize(("html", "text"), [
    (f"<table><tr><td>{'w' * 50}<td>a<tr><td>b<td>c</table>", f"{'w' * 50}  a\nb{' ' * 51}c"),
    ("<table><tr><td>a<br>bbb<td>c<td>d<br>e<br>f<tr><td>g<td>h<td>i</table>", "a    c  d\nbbb     e\n        f\ng    h  i"),
    ("<table><tr><td>a<p>b<td>c<tr><td><tr><td>d</table>", "a  c\n\nb\nd"), ("<table><tr><td>a<td><td>b<tr><td>c</table>", "a    b\nc"), ("<table></table>a", "a"),
])
def test_table_columns_stay_aligned(html, text):
    assert page_text.render(html) == text


def test_url_rules(spark):
    urls = ["http://a.NET/x?y", "http://net", "https://www.example.net/en/25#top", "x://b.example.com/de/q", "http://a.org/fr/x/?u=http://net/", "nope", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: ("net/", "block"), 1: (None, "allow"), 2: ("example.net/en/", "allow"), 3: ("example.com/de/", "block"), 4: ("org/fr/", "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_languages_of_held_out_documents(spark, data_root):
    found = queries.languages(spark, os.path.join(data_root, "sf0.001"))
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "lang")
    assert found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_language_of_odd_rows(spark):
    known = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "кот и собака", "ru"), (3, "x", None)], "doc_id long, text string, lang string")
    model = language.fit(known)
    texts = [(1, None), (2, ""), (3, "12 !"), (4, "кот"), (5, "the dog")]
    got = {r.doc_id: r.lang_pred for r in language.identify(spark.createDataFrame(texts, SCHEMA), model).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "ru", 5: "en"}


def test_more_languages_than_a_byte_counts(spark):
    """Each language has a letter of its own, so every word tells its language."""
    letters = [chr(0x4E00 + i) for i in range(200)]
    known = spark.createDataFrame([(i, f"{c * 3} " * 20, f"l{i:03}") for i, c in enumerate(letters)], "doc_id long, text string, lang string")
    a, b = f"{letters[150] * 3} " * 20, f"{letters[190] * 3} " * 30
    rows = language.identify(spark.createDataFrame([(1, a), (2, a + b)], SCHEMA), language.fit(known)).collect()
    assert {r.doc_id: (r.lang_pred, [s.lang for s in r.spans]) for r in rows} == {1: ("l150", ["l150"]), 2: ("l190", ["l150", "l190"])}


def test_toxicity_folds_look_alikes_and_spares_exceptions():
    lexicon = toxic.Lexicon({"idiot ": 4.0, "clow": 4.0}, 4.0, -3.0)
    toxic_ones = ["you idiot", "you 1d10t", "you іdіоt!", "clowns"]  # made up for the test
    assert all(lexicon.score(t) > 0.7 for t in toxic_ones)
    assert all(lexicon.score(t) < 0.1 for t in ["", "a clown fish", "idiotic", "plain words"])


def test_toxicity_reads_signs_at_the_ends_of_words_as_letters():
    lexicon = toxic.Lexicon({"stupid ": 4.0, "ass ": 4.0, "idio": 4.0}, 4.0, -3.0)
    toxic_ones = ["$tupid", "so '$tupid'!", "a$$", "an @$$.", "!diots", "$stupid$", "@stupid", "stupid!"]  # made up for the test
    assert all(lexicon.score(t) > 0.7 for t in toxic_ones)
    assert all(lexicon.score(t) < 0.1 for t in ["$5", "@55", "costs 4$$", "@home", "$$$", "pass!", "!"])
    assert toxic.fold("@home for $5, a$$ wow!") == ["home", "for", "a", "wow"]
    assert {"stupid ", "ass "} <= toxic.entries("$tupid a$$")


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return queries.tokenizer_model()


def test_samples_decode_and_differ(spark, model):
    rows = pieces.sample_pieces(spark.createDataFrame(ROWS, SCHEMA), model, samples=3).collect()
    assert len(rows) == len(ROWS) and all(r.restored for r in rows)
    for r in rows:
        assert len({tuple(s.pieces) for s in r.segmentations}) == len(r.segmentations) >= 1
    first = spark.createDataFrame([(r.doc_id, r.segmentations[0].pieces) for r in rows], "doc_id long, pieces array<int>")
    assert [r.text for r in pieces.decode_pieces(first, model).collect()] == [r[1] or "" for r in ROWS]
    again = pieces.sample_pieces(spark.createDataFrame(ROWS, SCHEMA).repartition(7), model, samples=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_samples_follow_their_probabilities(model):
    from recaudo.llm.textarrays import Run, mix

    n, text = 6000, b"the cat"
    run = Run(np.frombuffer(text * n, np.uint8), np.arange(n + 1) * len(text))
    _, logs, inclusion = pieces.sample(pieces.vocabulary(model), run, mix(np.arange(n, dtype=np.uint64)), 3)
    assert (np.exp(logs) / inclusion).sum(axis=0).mean() == pytest.approx(1, abs=0.02)  # weighted samples stand for all
