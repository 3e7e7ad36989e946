"""Main text of hand-written layouts, learned from pages whose markup names no article."""

import pytest

from logweave.llm import page_text

# Made-up pages. Every article has these blocks.
ARTICLE = ["Storm closes the harbour", "The harbour was closed on Monday after waves had damaged the outer wall and two of its lamps.",
           "Repairs will take until spring, the harbour master said, and ferries leave from the old pier until then."]
TITLE, FIRST, SECOND = ARTICLE
LAYOUTS = {
    "divisions": f"""<body><div id="menu"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></div>
        <div id="content"><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div><div id="footer"><p>Copyright 2021 Harbour News</p></div></body>""",
    "sections": f"""<body><header class="masthead"><a href="/">Harbour News</a></header><nav><a href="/">Home</a> <a href="/n">News</a></nav>
        <div class="post"><h2>{TITLE}</h2><p>{FIRST}</p><p>{SECOND}</p></div><aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Fish prices</a></li>
        <li><a href="/2">New ferry</a></li></ul></aside><footer>All rights reserved</footer></body>""",
    "comments": f"""<body><nav class="navbar"><ul><li><a href="/">Home</a></li></ul></nav><div class="entry-content"><h1>{TITLE}</h1><p>{FIRST}</p>
        <p>{SECOND}</p></div><div class="comments"><h3>Comments</h3><p>I hope they mend it soon, my boat is still inside.</p></div>
        <div class="cookie-notice"><p>We use cookies.</p></div></body>""",
}


@pytest.fixture(scope="module")
def model(spark):
    pages = spark.createDataFrame([(i, "u", html) for i, html in enumerate(LAYOUTS.values())], "page_id long, url string, html string")
    return page_text.fit_pages(pages)


@pytest.mark.parametrize("layout", sorted(LAYOUTS))
def test_menus_and_footers_go(model, layout):
    assert model.main_text(LAYOUTS[layout]).split("\n\n") == ARTICLE


def test_no_pages_at_all(spark):
    model = page_text.fit_pages(spark.createDataFrame([], "page_id long, url string, html string"))
    assert model.main_text(LAYOUTS["divisions"]).split("\n\n") == ARTICLE and model.main_text(None) == ""
