"""Classifiers, personal data, page text and archives. Texts, pages and numbers are made up for the tests."""

import gzip
import random
import time

import pytest
from pyspark.sql import functions as F

from crowdscore.llm import html_text, private_data, web_archives
from crowdscore.llm.labelled_pages import labelled_pages
from crowdscore.llm.language import fit_languages, identify
from crowdscore.llm.learn import held_out, within_bytes
from crowdscore.llm.quality import fit_quality, keep_good, score_quality


def words(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_quality_is_learned_and_covers_the_end_of_long_texts(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        text = words(rng, ["ta", "ri", "mo", "len"], rng.randint(20, 200))
        if not good:
            text += " " + (" ".join(w + "###" for w in words(rng, ["ta", "ri"], 30).split()) if i % 2 else "same " * 30)
        rows.append((i, text, "x"))
        labels.append((i, int(good)))
    long = words(rng, ["ta", "ri", "mo", "len"], 60_000)
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, long, "x"), (1003, long + " ta###" * 30, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    marks = spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(docs, marks)
    scored = score_quality(docs, model)
    got = {r.doc_id: r.score for r in scored.collect()}
    tested = {r.doc_id for r in docs.where(held_out(F.col("doc_id"))).collect()} & dict(labels).keys()
    assert sum((got[i] >= 0.3) == dict(labels)[i] for i in tested) > 0.95 * len(tested)
    assert got[1002] >= 0.3 > got[1003] and 0 <= got[1000] == got[1001] <= 1
    left = keep_good(docs, marks)
    assert left.columns == docs.columns and {r.score for r in left.collect()} == {"x"}


def test_language_is_learned(spark):
    rng = random.Random(2)
    kinds = {"aa": ["the", "ing", "wh"], "bb": ["ung", "sch", "ö"], "cc": ["eau", "é", "oi"]}
    rows = [(i, words(rng, kinds[k], rng.randint(3, 900)), k) for i in range(300) for k in [sorted(kinds)[i % 3]]]
    rows += [(500, None, "aa"), (501, "12 34 !!", "bb"), (502, words(rng, kinds["cc"], 50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify(docs, fit_languages(docs)).collect()}
    tested = {r.doc_id for r in docs.where(held_out(F.col("doc_id")) & (F.col("doc_id") < 500)).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in tested)
    assert (got[500].lang_pred, got[501].lang_pred, got[502].lang_pred) == ("und", "und", "cc")
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_languages_are_learned(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, ["the", "ing", "wh"], 8), "aa") for i in range(6000)]
    rows += [(i, words(rng, ["ung", "sch", "ö"], 30), "bb") for i in range(6000, 6006)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, 100)
    assert model[0] == ["aa", "bb"]
    assert {r.lang_pred for r in identify(docs.where("lang = 'bb'"), model).collect()} == {"bb"}


def test_training_texts_stay_within_their_bytes(spark):
    rows = [(i, "é" * (50 + i), "ab"[i % 2]) for i in range(200)] + [(900, "x" * 5000, "a"), (901, "x" * 4000, "b")]
    sample = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    size = lambda rows: sum(len(r.text.encode()) for r in rows)
    got = within_bytes(sample, 9000, longest=3000).collect()
    assert 8000 < size(got) <= 9000 and not {900, 901} & {r.doc_id for r in got}
    got = within_bytes(sample, 4000, "lang", longest=3000).collect()
    assert all(3000 < size([r for r in got if r.lang == x]) <= 4000 for x in "ab")
    assert within_bytes(sample).count() == len(rows)


def test_the_end_of_a_long_text_is_learned_too(spark):
    """The second language's letters only appear far into its texts."""
    rng = random.Random(6)
    start = lambda: words(rng, ["the", "ing", "wh"], 700)
    rows = [(i, start() if i % 2 else start() + " " + words(rng, ["ung", "sch", "ö"], 2000), "ab"[1 - i % 2]) for i in range(40)]
    rows += [(100 + i, words(rng, ["ung", "sch", "ö"], 40), None) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify(docs.where("doc_id >= 100"), fit_languages(docs)).collect()} == {"b"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert identify(docs, fit_languages(docs)).first().lang_pred == "und"
    assert 0 <= score_quality(docs, fit_quality(docs, none)).first().score <= 1


@pytest.fixture(scope="module")
def pages_model():
    return html_text.train(labelled_pages())


def test_main_text(pages_model):
    page = """<!DOCTYPE html><title>x</title><script>var a="<p>no</p>";</script><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice"><p>We use cookies, many of them, on all of our pages.</p></div>
      <article><h1>A  title &amp; more</h1><p>First <b>bold</b>\n text<br>after break<p>Second &lt;p&gt; &eacute;
      <ul><li>one<li>two</ul><form><input><button>Send</button></form></article>
      <div id="comments"><h3>Comments</h3><p>I read this and found it very interesting indeed.</p></div><footer>&copy; all</footer>"""
    assert pages_model.main_text(page) == "A title & more\nFirst bold text after break\nSecond <p> é\none\ntwo"
    assert pages_model.main_text("") == pages_model.main_text("<article></article>") == pages_model.main_text("<!-- only") == ""


def test_page_model_on_unseen_pages(pages_model):
    right = blocks = 0
    for source in labelled_pages(60, seed=99):
        page = html_text.parse(source)
        truth = [0] * len(page.tags)
        for i in range(1, len(truth)):
            truth[i] = 1 if 'data-main="1"' in page.names[i] else 0 if 'data-main="0"' in page.names[i] else truth[page.parents[i]]
        own = [sum(pages_model.weights.get(f, 0) for f in fs) for fs in html_text.features(page)]
        content, _ = html_text.marginals(page.parents, own, pages_model.edge)
        pieces = [n for block in page.blocks for n, _ in block]
        right += sum((content[n] >= 0.5) == truth[n] for n in pieces)
        blocks += len(pieces)
    assert right > 0.97 * blocks


def test_marginals_equal_enumeration():
    import itertools
    import math

    parents, own, edge = [-1, 0, 0, 1, 1, 2], [0.3, -1.0, 0.5, 2.0, -0.7, 0.1], (0.9, 0.4)
    total, yes, both = 0.0, [0.0] * 6, [0.0] * 6
    for x in itertools.product((0, 1), repeat=6):
        w = math.exp(sum(o * v for o, v in zip(own, x)) + sum(edge[0] * (x[i] & x[p]) + edge[1] * (1 - x[i]) * (1 - x[p]) for i, p in enumerate(parents) if i))
        total += w
        for i in range(6):
            yes[i] += w * x[i]
            both[i] += w * x[i] * x[parents[i]] if i else 0
    content, agree = html_text.marginals(parents, own, edge)
    assert content == pytest.approx([v / total for v in yes]) and agree == pytest.approx([v / total for v in both])


def test_personal_data(spark):
    field = private_data.SpanField().fit(private_data.labelled_lines())
    unseen = private_data.labelled_lines(300, seed=77)
    assert sum(field.spans(text) == spans for text, spans in unseen) > 0.97 * len(unseen)
    cases = {
        1: ("é a.b@c.example.org, 10.0.0.255 and 10.0.0.256", "email:2:19,ip:21:31"),
        2: ("4111 1111 1111 1111 or +44 20 7946 0958", "card:0:19,phone:23:39"),
        3: ("a@b@c.de 1.2.3.4.5.6.7.8", "email:2:8,ip:9:16,ip:17:24"),
        4: (None, ""),
        5: ("", ""),
        6: ("call (212) 555-0142 today", "phone:5:19"),
        7: ("9" * 200_000, ""),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in cases.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in private_data.find_private_data(docs, field).collect()}
    assert {i: r.spans for i, r in got.items()} == {i: s for i, (_, s) in cases.items()}
    assert got[6].n_phone == 0 and got[6].base_sha256 == got[4].base_sha256


def test_long_lists_of_phone_numbers_are_found_whole():
    field = private_data.SpanField().fit(private_data.labelled_lines())
    # Made-up numbers.
    text = " ".join(f"212-555-{i:04}" for i in range(100, 600))
    assert field.spans(text) == [(13 * i, 13 * i + 12, "phone") for i in range(500)]


def test_archives_of_both_versions_round_trip(spark, tmp_path):
    def record(url, body, version, date="20310612101112"):
        more = "200 - - 0 x.arc " if version == 2 else ""
        return f"{url} 192.0.2.7 {date} text/html {more}{len(body)}\n".encode() + body + b"\n"

    http = lambda payload: b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n" + payload
    for version in (1, 2):
        about = f"{version} 0 test\nURL and so on\n\n".encode()
        data = f"filedesc://x 0.0.0.0 20310612 text/plain {len(about)}\n".encode() + about
        data += record("http://a.example/ b", http(b"\xff\x00\r\n\r\nWARC/1.1 \n"), version, f"203106121011{10 + version}")
        data += record(f"http://e{version}.example/", http(b""), version) + record(f"dns:v{version}", b"plain %d" % version, version)
        (tmp_path / f"{version}.arc").write_bytes(gzip.compress(data) if version == 2 else data)
    out = str(tmp_path / "warc")
    web_archives.convert(spark, str(tmp_path / "*.arc"), out)
    rows = [r for r in web_archives.read_warc(spark, out).collect() if r.record_type != "warcinfo"]
    kinds = sorted((r.url, r.record_type, bytes(r.payload)) for r in rows if r.record_type != "revisit")
    binary = b"\xff\x00\r\n\r\nWARC/1.1 \n"
    assert [k for k in kinds if "//e" not in k[0]] == [("dns:v1", "resource", b"plain 1"), ("dns:v2", "resource", b"plain 2"), ("http://a.example/ b", "response", binary)]
    first = {r.payload_digest: r for r in rows if r.record_type == "response"}
    again = [r for r in rows if r.record_type == "revisit"]
    assert len(again) == 2 and all(r.refers_to == first[r.payload_digest].record_id for r in again)
    assert {r.date for r in rows if r.url.endswith(" b")} == {"2031-06-12T10:11:11Z", "2031-06-12T10:11:12Z"}
    assert first[web_archives.digest(binary)].date == "2031-06-12T10:11:11Z"


SENTENCE = "The river and its towns have long been known for trade in wool, salt and glass, and people still come."


@pytest.mark.parametrize(
    "page",
    [
        "<body><nav><a href=/>Home</a></nav><h1>Trade</h1><p>{s}</p><p>{s} {s}</p><footer>Copyright</footer></body>",
        "<body><div class=qzx><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div><div class=kq7><h1>Trade</h1><p>{s}</p><p>{s} {s}</p></div></body>",
        "<main><h1>Trade</h1><p>{s}</p><aside><p>Also read: {s}</p></aside><p>{s} <span class=ad>Buy now</span>{s}</p></main>",
        "<main><h1>Trade</h1><p>{s}</p><div class=teasers><p>Next: {s}</p></div><p>{s} <a class=zq href=/x>{s}</a></p></main>",
        "<article><h1>Trade</h1><p>{s}</p><p>{s} {s}</p><footer><p>Written by nobody</p></footer></article>",
    ],
)
def test_unmarked_articles_are_kept_and_marked_parts_dropped(pages_model, page):
    assert pages_model.main_text(page.format(s=SENTENCE)) == f"Trade\n{SENTENCE}\n{SENTENCE} {SENTENCE}"


def test_formulas_stay_in_their_paragraph(pages_model):
    page = f"<article><p>{SENTENCE} Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>"
    assert pages_model.main_text(page) == f"{SENTENCE} Here x=2 holds."


@pytest.mark.parametrize("opening", ["<div>", "<p><button><div>", "<span class=a>", "<li><b>"])
def test_deep_nesting_takes_linear_time(opening):
    start = time.process_time()
    assert html_text.parse(opening * 20_000 + SENTENCE + "</p></div></span>" * 20_000).blocks
    assert time.process_time() - start < 3


def test_pages_with_nulls_and_other_columns(spark, pages_model):
    rows = [(1, None, None, "x"), (None, "u", "", "x"), (2, "u", f"<article><p>{SENTENCE}</p></article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    want = {(1, None, "", 0), (None, "u", "", 0), (2, "u", SENTENCE, len(SENTENCE))}
    assert {tuple(r) for r in html_text.extract_text(pages, pages_model).collect()} == want
    assert html_text.extract_text(pages.limit(0), pages_model).isEmpty()
