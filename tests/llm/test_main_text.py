import re
import time
from itertools import product

import numpy as np
import pytest

from casebook.llm.boosting import BoostedTrees
from casebook.llm.main_text import Page, default_model, extract_main_text, likeliest
from casebook.llm.page_examples import made_up_pages


def test_blocks_of_broken_markup():
    page = Page('<p>a<b>b</b>\n c&amp;d<br>e<p class="x>y">f<!-- <p> --><script>"</p>"</script>g<ul><li>h<li>i</ul>j</div> k < l')
    assert [t for _, t in page.blocks] == ["ab c&d e", "fg", "h", "i", "j", "k < l"]
    assert page.tags == ["#", "p", "p", "ul", "li", "li"]


def test_choice_is_the_likeliest_without_contradictions():
    rng = np.random.default_rng(2)
    for _ in range(30):
        parents = [0] + [int(rng.integers(0, i)) for i in range(1, 9)]
        odds = rng.standard_normal(9).tolist()
        fits = [k for k in product([False, True], repeat=9) if k[0] and all(k[parents[i]] or not k[i] for i in range(9))]
        assert likeliest(parents, odds) == list(max(fits, key=lambda k: sum(o for o, own in zip(odds, k) if own)))


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 4))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    trees = BoostedTrees(trees=40).fit(x[:1500], y[:1500])
    assert ((trees.score(x[1500:]) > 0) == y[1500:]).mean() > 0.95


def test_pages_that_were_not_fitted():
    wrong = 0
    pages = made_up_pages(200, seed=99)
    for html, found in zip(pages, default_model().extract(pages)):
        page, own = Page(html), []
        for mark, parent in zip(page.marks, page.parents):
            own.append(mark == "keep" or mark != "drop" and bool(own) and own[parent])
        wrong += found != "\n\n".join(t for n, t in page.blocks if own[n])
    assert wrong <= 10


def test_a_page_with_everything_around_it():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
    <div class="ad">Buy this now, it is cheap and good.</div><article><h1>Fish &amp; chips</h1><p><b>They are <i>old</i>.<br><p>And   good,
    as they say in many places along the coast.</p></article><footer>&copy; me</footer></body></html>"""
    assert default_model().extract([html, None, "", "<"]) == [
        "Fish & chips\n\nThey are old.\n\nAnd good, as they say in many places along the coast.", "", "", ""]


def test_elements_named_like_those_without_text():
    body = "<article><h1>Fish</h1><p>They are old, as they say in many places along the coast.</p></article>"
    text = "Fish\n\nThey are old, as they say in many places along the coast."
    for before in ("<svg-icon name='x'></svg-icon>", "<title-bar></title-bar>", "<template-part></template-part>", "<iframe-box></iframe-box>",
                   '<svg class="a>b" width="5"/>', "<svg/>", "<svg\n/>", "<svg width='5'><path d='M0'/><text>no</text></svg>"):
        assert default_model().extract([f"<html><body>{before}{body}</body></html>"]) == [text], before


def test_text_outside_all_elements():
    assert default_model().extract(["Just <b>some</b> words.", "One.<br>Two.<p>", "1 < 2"]) == ["Just some words.", "One. Two.", "1 < 2"]


def test_odd_markup_takes_linear_time():
    began = time.time()
    for html in ("<div>" * 50_000, "<a " * 100_000, "<p>" * 50_000, "</li>" * 100_000, "<!--" * 50_000, '<a "' * 50_001, "<script>" * 20_000, "<li><ul>" * 20_000, "<svg " * 50_000, "<svg '" * 50_001):
        default_model().extract([html])
    assert time.time() - began < 60


# Made-up pages in forms that the training examples don't have. Each holds a title with the word "wanted" and both
# paragraphs; whatever must be left out has the word "unwanted".
FIRST = "The harbour was built in three stages, the last of which ended in the spring, when the new pier opened to the public."
SECOND = "Since then, boats from four villages land here. Their crews sell fish in the old hall, as their parents did before them."
MENU = '<a href="/">unwanted home</a> <a href="/n">unwanted news</a> <a href="/c">unwanted contact</a>'
REMARK = "I was there last year, and it was unwanted. The weather was fine, the food too, and we stayed for a week."
OTHER_FORMS = {
    "plain divs": f"<html><body><div>{MENU}</div><div><div>A wanted harbour</div><div>{FIRST}</div><div>{SECOND}</div></div></body></html>",
    "wiki": f"""<html><body class="mediawiki ltr"><div id="mw-page-base"></div><div id="content" class="mw-body" role="main"><h1 id="firstHeading">Wanted
        harbour</h1><div id="bodyContent"><p>{FIRST}</p><h2><span>History</span></h2><p>{SECOND}</p></div></div>
        <div id="mw-navigation"><div id="p-personal"><ul><li><a href="/l">unwanted log in</a></li><li><a href="/t">unwanted talk</a></li></ul></div></div></body></html>""",
    "discussion service": f"""<body><div class="site"><div class="entry"><h2>Wanted harbour</h2><p>{FIRST}</p><p>{SECOND}</p></div>
        <section id="disqus_thread"><div class="x1"><p>{REMARK}</p></div><div class="x1"><p>{REMARK}</p></div></section></div></body>""",
    "blog": f"""<body class="single comments-open"><div id="page"><div id="primary"><main id="main"><article id="post-12" class="post-12 type-post hentry">
        <header class="entry-header"><h1 class="entry-title">Wanted harbour</h1></header><div class="entry-content"><p>{FIRST}</p><p>{SECOND}</p></div></article>
        <div id="comments" class="comments-area"><h2>2 unwanted thoughts</h2><ol class="comment-list"><li id="comment-3"><article class="comment-body">
        <div class="comment-content"><p>{REMARK}</p></div></article></li></ol></div></main></div></div></body>""",
    "layout table": f"""<body bgcolor="#ffffff"><table width="100%"><tr><td width="20%">{MENU}</td><td><font size="5">Wanted harbour</font>
        <p>{FIRST}<p>{SECOND}</td></tr></table></body>""",
    "line breaks only": f"<body><b>Wanted harbour</b><br><br>{FIRST}<br><br>{SECOND}</body>",
    "paragraphs in the body": f"<html><body><ul>{MENU.replace('<a', '<li><a')}</ul><h1>Wanted harbour</h1><p>{FIRST}</p><p>{SECOND}</p></body></html>",
    "names that say nothing": f"""<body><div class="css-1dbjc4n"><div class="css-a1 r-13awgt0">{MENU}</div><div class="css-x9"><h1 class="css-h">Wanted harbour</h1>
        <div class="css-p"><p class="css-q">{FIRST}</p><p class="css-q">{SECOND}</p></div></div></div></body>""",
    "answers to a post": f"""<body><div id="wrapper"><div class="postContent"><h1>Wanted harbour</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <ul class="userComments"><li><div class="who">unwanted Kim</div><div>{REMARK}</div></li><li><div class="who">unwanted Lee</div><div>{REMARK}</div></li></ul></div></body>""",
    "sections": f"""<body><div role="navigation">{MENU}</div><div role="main"><section><h2>Wanted harbour</h2><p>{FIRST}</p></section><section><h2>Today</h2>
        <p>{SECOND}</p></section></div><div role="contentinfo" class="site-footer"><p>unwanted rights, all of them reserved.</p></div></body>""",
    "consent layer": f"""<body><div class="consent-overlay"><div><p>We and our partners store unwanted data on your device, and read it, to show adverts.</p></div></div>
        <div class="container"><div class="row"><div class="col-md-8"><h1>Wanted harbour</h1><p>{FIRST}</p><p>{SECOND}</p></div></div></div></body>""",
    "news": f"""<body class="article-page"><div class="global-wrapper"><div class="ticker">{MENU}</div><div class="grid"><div class="story__body">
        <h1 class="story__title">Wanted harbour</h1><p>{FIRST}</p><figure><img><figcaption>The pier</figcaption></figure><p>{SECOND}</p></div>
        <div class="story__aside"><ul><li><a href="/q">unwanted: five things to know about boats</a></li></ul></div></div></div></body>""",
    "forum": f"""<body><div id="main-wrap"><div class="topic"><h3>Wanted harbour</h3><div class="message-text">{FIRST}<br><br>{SECOND}</div></div>
        <div class="replies-list"><div class="r">{REMARK}</div><div class="r">{REMARK}</div></div></div></body>""",
    "manual": f"""<body><div class="wy-grid"><nav class="wy-nav-side"><ul><li><a href="/">unwanted intro</a></li></ul></nav><section class="wy-nav-content-wrap">
        <div class="wy-nav-content"><div class="document"><h1>Wanted harbour</h1><p>{FIRST}</p><p>{SECOND}</p></div></div></section></div></body>""",
    "frameset era": f"<html><body><center><h1>Wanted harbour</h1></center><hr><p>{FIRST}<p>{SECOND}<hr><address>{MENU}</address></body></html>",
}


@pytest.mark.parametrize("form", OTHER_FORMS)
def test_forms_unlike_the_examples(form):
    text = default_model().extract([OTHER_FORMS[form]])[0]
    assert FIRST in text and SECOND in text
    assert "anted harbour" in text
    assert "unwanted" not in text


def test_every_page_has_a_row(spark):
    df = spark.createDataFrame([(1, "u", "<article><p>Some text, quite long enough to be read.</p></article>", "x"), (2, None, None, "x")],
                               "page_id long, url string, html string, text string")
    assert {(r.page_id, r.url, r.text) for r in extract_main_text(df).collect()} == {
        (1, "u", "Some text, quite long enough to be read."), (2, None, "")}
    assert extract_main_text(df.limit(0)).count() == 0
