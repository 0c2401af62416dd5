"""Main text of made-up pages with the layouts that sites use."""

from __future__ import annotations

import pytest

from feedlake.llm.main_text import extract_main_text, main_text

STORY = "The river rose again in the night and the people of the lower town carried their beds upstairs. " * 3
MORE = "By noon the water stood at the church door, and nobody spoke of anything else for a week. " * 3
BODY = f"<h1>High &amp; low</h1><p>{STORY}</p><p>Short.</p><p>See the <a href='/map'>map</a>.</p><p>{MORE}</p>"
TEXT = " ".join(f"High & low {STORY} Short. See the map. {MORE}".split())
MENU = "<ul>" + "".join(f"<li><a href='/{k}'>Page {k}</a></li>" for k in range(8)) + "</ul>"
REPLIES = "<p>What a story, I was there and saw it all, thank you for it!</p>" * 20


@pytest.mark.parametrize("page", [
    f"<html><body><nav>{MENU}</nav><article>{BODY}</article><footer>&copy; Town News</footer></body></html>",
    f"<body><header><h1>Town News</h1></header><main><article><header><h1>High &amp; low</h1></header>{BODY[23:]}</article></main>",
    f"<div class='site-header'>Town News</div><div id=content class='has-sidebar'>{BODY}</div><div class='left-sidebar'>{STORY}</div>",
    f"<article>{BODY}<section id='comments'>{REPLIES}</section></article><aside>{STORY}</aside>",
    f"<article>{BODY}<div class='cookie-notice'>We use cookies.</div><form>Your name <input></form></article>",
    f"<body><div class=a1>{MENU}</div><div class=b2>{BODY}</div><div class=c3>&copy; 2020</div></body>",
    f"<body><div class=a1>{MENU}</div><div class=b2><h1>High &amp; low</h1><div>{BODY[23:]}</div></div></body>",
    f"<form id=page><div class=ad-slot>Buy now!</div><div>{BODY}</div></form>",
    f"<ARTICLE>{BODY}<script>if (a < b) {{ write('<p>no</p>') }}</script><style>p {{}}</style><!-- <p>no</p> --></ARTICLE>",
    f"<main>{BODY}</main><script>never closed <p>no</p>",
])
def test_layouts(page):
    assert main_text(page) == TEXT


def test_white_space_and_character_references():
    assert main_text("<p>a<b>b</b>c<br>d\n\n e&nbsp;f &lt;g&gt; &#233;&#x20AC;<p>h") == "abc d e f <g> é€ h"
    assert main_text("<b><p>wo</b>rd</p>next") == "word next"
    assert main_text("1 < 2 and a<b") == "1 < 2 and a"


@pytest.mark.parametrize("page", ["<div>" * 20_000 + "deep", "<!-- " * 50_000, "<a \"'" * 50_000, "<p>x" * 50_000, "<i><b>" * 20_000 + "</i>" * 20_000])
def test_broken_and_very_long_pages(page):
    assert main_text(page) in ("deep", "", " ".join("x" * 50_000))


def test_pages_keep_their_other_columns(spark):
    rows = [(1, f"<article>{BODY}</article>", "old", 5), (2, None, "old", 5), (3, "", None, None), (3, "<br>", None, None), (4, "plain", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, html_size int")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "html_size", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, 5, TEXT), (2, 5, ""), (3, None, ""), (3, None, ""), (4, 1, "plain")], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []
