"""Main text of made-up pages in common layouts, of broken pages, and of the whole page table."""

import html
import re
import time

import pytest

from logloom.llm.page_text import extract_pages, page_text_report
from logloom.sources.tables import read_table

PARAGRAPHS = [
    "The council met on Tuesday evening and spoke for three hours about the new road to the quarry.",
    "It will be built.",
    "Work begins in autumn, when the fields are empty and the ground is still dry enough for heavy machines.",
    "The baker asked who would pay, and the mayor answered that the quarry would pay half of it.",
    "Nobody laughed.",
    "A second meeting about the bridge is planned for the first week of October in the same hall.",
]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = " ".join(PARAGRAPHS)
SIDEBAR = '<div class="sidebar"><p>Follow us for more news from the valley every single day</p></div>'
COMMENTS = "<p>I still think the old road is good enough for all of us.</p><p>Who counted the lorries?</p>"
CASES = {
    "wrapper with a sidebar": (f'<div class="content-sidebar-wrap"><div>{BODY}</div>{SIDEBAR}</div>', TEXT),
    "wrapper, then comments": (
        f'<div class="content-sidebar-wrap"><div>{BODY}</div><div class="comments">{COMMENTS}</div></div>', TEXT),
    "page-wide form": (f'<form>{BODY}</form><div class="comments">{COMMENTS}</div>', TEXT),
    "comments without a telling class": (f"<div>{BODY}</div><div><div>{COMMENTS}</div></div>", TEXT),
    "wrapper of the whole page": (f'<div class="has-sidebar widget-page">{BODY}</div>', TEXT),
    "sources": (f"<article>{BODY}<ul><li><a href=1>Minutes</a></li><li><a href=2>Map</a></li></ul></article>",
                f"{TEXT} Minutes Map"),
    "advert in a plain element": (f"<div>Buy one lamp, get one free</div><div>{BODY}</div>", TEXT),
    "equal sections": (f"<div>{BODY}</div>".replace("</p><p>Work", "</p></div><div><p>Work")
                       .replace("</p><p>Nobody", "</p></div><div><p>Nobody"), TEXT),
    "quote in a bare value": (f"<article><a href=/o'brien>Who</a> {BODY}</article>", f"Who {TEXT}"),
    "title in a header": (f"<article><header><h1>Road news</h1></header>{BODY}</article>", f"Road news {TEXT}"),
    "bare less-than sign": ("if 5 < 6 then all is well", "if 5 < 6 then all is well"),
    "tag in a quoted value": (f'<article><img alt="a > b">{BODY}</article>', TEXT),
    "cut off in a tag": (f'<article>{BODY}<a href="/more', TEXT),
    "formula": ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "So x=2 holds."),
    "no text": ("<article></article><footer>Imprint</footer>", ""),
    "null": (None, ""),
    "empty": ("", ""),
}


def test_layouts(spark):
    pages = [(i, name, page) for i, (name, (page, _)) in enumerate(CASES.items())] * 2
    found = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == len(pages)
    assert {r["url"]: r["text"] for r in found} == {name: want for name, (_, want) in CASES.items()}
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(empty).collect() == []


@pytest.mark.parametrize("piece", ["<a ", "<div>", "</p>", "<div></p>", "<a href=\"", "<p x='", "<!--", "<svg>", "< "])
def test_broken_pages_take_linear_time(piece):
    from logloom.llm.page_text import text_blocks
    text_blocks("<p>warm-up</p>")
    started = time.process_time()
    text_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 5


def test_whole_table(spark, data_root):
    d = f"{data_root}/sf0.01"
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text_report(spark, d).collect()}
    pages = read_table(spark, d, "pages").collect()
    assert len(found) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*?)(</article>|\Z)", page["html"], re.DOTALL)[1]
        article = re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", article))
        want = " ".join(html.unescape(article).split())
        assert found[page["page_id"]] == (want, len(want))
