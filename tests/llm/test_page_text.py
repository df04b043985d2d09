"""Main text of pages whose layouts the model was not counted from, all made up for the test."""

from __future__ import annotations

import pytest

from taxilake.llm import page_text

TEXT = "Invented words of a longer paragraph that goes on for quite some time, with commas. " * 3
P = f"<p>{TEXT}"
NOT = P.replace("Invented", "NOT")
BODY = TEXT.strip()

PAGES = {
    "no structure": (f"<p>Hello &amp; good<br>day<p>Second\n  short.{P}", ["Hello & good day", "Second short.", BODY]),
    "comments inside": (
        f'<html><head><title>NOT</title></head><body><div class="navbar"><a href=x>NOT</a></div><div class="article-body">'
        f'<h1>Ttl</h1>{P}</p><p>Ok.</p><div class="comments"><p>NOT me</p>{NOT * 9}</div></div>'
        f'<div class="cookie-banner">NOT We use cookies</div><footer>NOT</footer></body></html>', ["Ttl", BODY, "Ok."]),
    "beside and form": (
        f"<body><header><h1>NOT</h1><nav><a>NOT</a></nav></header><main><article><header><h1>Ttl</h1></header>{P}</p>"
        f'<aside><p>NOT</p></aside><form><p>NOT</p><input></form><p>Ok.</p></article><section id="comments"><h2>NOT</h2>'
        + f'<div class="comment">{NOT}</div>' * 15 + f'</section></main><div class="sidebar">{NOT}</div>', ["Ttl", BODY, "Ok."]),
    "many wrappers": (
        f'<body><div class="page"><div class="top-bar">NOT</div><div class="col"><div class="entry-content"><h1>Ttl</h1>{P}'
        f'<div class="sponsored">{NOT}</div>{P}<ul class="social-links"><li><a>NOT</a></ul></div><ul class="comment-list">'
        f'<li>{NOT}<li>{NOT}</ul></div><div class="widget-area"><p>NOT</p></div></div>', ["Ttl", BODY, BODY]),
    "short article": (f'<article><h1>Ttl</h1><p>Short.</p></article><div id="disqus_thread">{NOT * 40}</div>', ["Ttl", "Short."]),
    "no names": (f"<body><div><a>NOT</a><a>NOT</a></div><div><h1>Ttl</h1>{P}{P}<p>Ok</p></div><div><small><a>NOT</a></small></div>",
                 ["Ttl", BODY, BODY, "Ok"]),
    "script with markup": ('<article><script>var a="<p>NOT</p>"</script><style>NOT</style><p>1 &lt; 2 &#8364;<!-- NOT --></p></article>',
                           ["1 < 2 €"]),
    "only a menu": ("<nav><a>NOT</a></nav>", []),
    "empty": ("", []), "null": (None, []),
}


@pytest.fixture(scope="module")
def texts(spark):
    """Extracted with a model counted from the layouts and from a few pages that mark their article."""
    marked = [(i, f"<html><head><title>x</title></head><body><nav><ul>{'<li><a>menu</a>' * 5}</ul></nav><div class=ad>Buy this.</div>"
               f"<article><h1>Title</h1><p>{'Some words. ' * (i % 40)}</p><p>Two.</p></article><footer>Legal</footer>") for i in range(60)]
    model = page_text.train(spark.createDataFrame(marked, "page_id long, html string"))
    rows = [(name, html, "replaced", i) for i, (name, (html, _)) in enumerate(PAGES.items())]
    pages = spark.createDataFrame(rows + rows[:1], "page_id string, html string, text string, features int")
    found = page_text.extract_text(pages, model)
    assert found.columns == ["page_id", "html", "features", "text"]
    rows = found.collect()
    assert len(rows) == len(PAGES) + 1
    return {r.page_id: r.text for r in rows}


@pytest.mark.parametrize("name", PAGES)
def test_only_main_text_stays(texts, name):
    assert texts[name] == "\n".join(PAGES[name][1])


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert page_text.extract_text(pages, page_text.train(pages)).count() == 0
