"""Archives read back as written, and article text of made-up pages."""

from __future__ import annotations

import hashlib
import time
from datetime import UTC, datetime

import pytest

from edgescore.llm.html_text import classify, fit_tree, main_text, training_blocks
from edgescore.llm.warc import read_archives, read_records, write_archives


def test_archives_return_every_page(spark, scratch):
    # Made up: a payload that holds a whole record of its own.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.1\r\n"
    big = "é" * 700 + inner
    pages = [(1, "u1", big), (2, "u2", big), (9, None, big), (3, "u\r\n3", inner), (4, "u4", None), (5, "u5", ""),
             (6, "u6", "same"), (7, "u7", "same")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r["record_id"]: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        row, payload = found[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row["refers_to"] == ("<urn:page:9>" if page_id in (1, 2) else None)
        assert row["record_type"] == ("revisit" if page_id in (1, 2) else "response")


def test_every_payload_of_a_repeated_id_is_stored(spark, scratch):
    shared, own = "a" * 1500, "b" * 1500
    write_archives(spark.createDataFrame([(1, "u", shared), (1, "u", own), (2, "v", shared)],
                                         "page_id long, url string, html string"), f"{scratch}/warc")
    found = {(r["record_id"], r["payload_digest"]): r["record_type"]
             for r in read_archives(spark, f"{scratch}/warc").collect()}
    digests = [hashlib.sha1(p.encode()).hexdigest() for p in (shared, own)]
    assert found == {("<urn:page:1>", digests[0]): "revisit", ("<urn:page:1>", digests[1]): "response",
                     ("<urn:page:2>", digests[0]): "response"}


def test_records_have_the_mandatory_fields_and_archives_are_closed_by_size(spark, scratch):
    pages = [(i, f"u{i}", str(i) * 3_000_000) for i in range(1, 6)] + [(i, "v", "small " * 300) for i in range(6, 9)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    write_archives(table, f"{scratch}/warc", datetime(2026, 3, 1, 12, tzinfo=UTC))
    archives = [r[0] for r in spark.read.format("binaryFile").load(f"{scratch}/warc").select("content").collect()]
    assert len(archives) == 4 and max(map(len, archives)) < 7_000_000
    records = [record for data in archives for record in read_records(data)]
    for headers, payload in records:
        assert headers["WARC-Date"] == "2026-03-01T12:00:00Z" and int(headers["Content-Length"]) == len(payload)
        assert headers["WARC-Record-ID"].startswith("<urn:page:") and headers["WARC-Type"] in ("response", "revisit")
        assert ("WARC-Profile" in headers) == ("WARC-Refers-To" in headers) == (headers["WARC-Type"] == "revisit")
    assert sorted(len(p) for _, p in records) == [0, 0, 1800, *[3_000_000] * 5]
    write_archives(table.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_article_text_of_odd_pages():
    tree = fit_tree(*training_blocks())
    page = """<!doctype html><title>T</title><script>var a = "</p><p>no";</script><nav><a href="/">Home</a></nav>
    <article><h1>A &amp; B</h1><p class='x>y'>First&nbsp;<b>bo</b>ld<br>line <!-- <p>gone</p> --> ends here today.
    <p>Second one is a little longer than the first, and it has <a href=#>a link</a>.</p>
    <div class="comments"><p>Great article, I read it twice and sent it to my friends.</p></div></article>
    <footer>Contact us at any time for more about this site and its makers.</footer>"""
    assert main_text(page, tree) == ("A & B First bold line ends here today. "
                                     "Second one is a little longer than the first, and it has a link.")
    assert main_text(None, tree) == main_text("", tree) == main_text("<nav>Home</nav>", tree) == ""
    assert main_text("<article><p>cut off in the mid", tree) == "cut off in the mid"


def test_article_text_inside_page_wide_elements():
    tree = fit_tree(*training_blocks())
    text = "The bridge was closed for two years and opens again on Sunday with a walk for everyone."
    teaser = "<article><p>Ten more stories about bridges that our readers liked in the last month.</p></article>"
    bar = f'<nav><a href="/">Home</a></nav><aside>{teaser}</aside><div class="related">{teaser}</div>'
    for page in (f"<form>{bar}<article><p>{text}</p></article></form>",
                 f'<div class="content-sidebar-wrap">{bar}<main><p>{text}</p></main></div>',
                 f'<form>{bar}<div class="content-sidebar-wrap"><main><p>{text}</p></main></div></form>',
                 f'<form><div class="menu"><a href="/">Home</a></div><div><p>{text}</p></div></form>',
                 f'<article><p>{text}</p><div class="comments">{teaser}</div></article>{bar}'):
        assert main_text(page, tree) == text


@pytest.mark.parametrize("markup, text", [
    # Made-up markup with the slips that real pages have.
    ("""<p class="a"">one two</p>""", "one two"),
    ("<p title=it's>one two</p>", "one two"),
    ('<p title="open>one two</p>', "one two"),
    ("<script src=https://a.b/c/>var x</script><p>one two</p>", "one two"),
    ("<script/>var x</script><svg/><p>one two</p>", "one two"),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds", "so x=1 holds"),
    ('<p>one<p class="advert">buy now<p>two', "one two"),
    ('<ul><li>one<li class="comment">so true<ul><li>indeed</ul><li>two</ul>', "one two"),
    ('<p data-id="advert" title="class=comment">one two', "one two"),
    ("<p>a < b and <b>c</b>", "a < b and c"),
])
def test_slips_and_marked_paragraphs(markup, text):
    assert main_text(f"<article>{markup}</article>", fit_tree(*training_blocks())) == text


def test_blocks_without_telling_names():
    features, labels = training_blocks()
    tree = fit_tree(features, labels)
    assert (classify(tree, features) == labels).all()
    story = ["The old mill was sold to a group of neighbours who want to grind flour there again.", "Work starts in May.",
             "They are looking for people who can repair the wheel and the roof before the winter comes."]
    page = ("<div><a href=/>News of the whole valley today</a> <a href=/s>Sports</a></div>"
            + "".join(f"<div>{t}</div>" for t in story) + "<div><a href=/m>More stories from the valley</a></div>")
    assert main_text(page, tree) == " ".join(story)


def test_deep_and_long_pages_take_linear_time():
    tree, deep = fit_tree(*training_blocks()), 20_000
    start = time.process_time()
    assert main_text('<div class="ad">' * deep + "x" + "<ul><li>a</li>" * deep, tree) == ""
    assert main_text("<article>" + "<div>x" * deep + "</b></div><li>q</li>" * deep, tree).count("q") == deep
    assert time.process_time() - start < 30
