"""Labelled pages from which the extraction of main text is learned.

Pages are put together at random from the fragments below and filled with
made-up words. Elements marked `keep` hold main text, those marked `drop` don't;
both marks reach down to whatever is inside. `{as-...}` becomes a class or an id
from the list of that name, often among names that mean nothing.
"""

from __future__ import annotations

import random
import re

NAMES = {
    "main": """content article post entry story text body main bodyContent mw-content-text mw-parser-output post-content entry-content
        article-body story-body blog-post page-content prose markdown-body post-body articleText news-text single""",
    "title": "entry-header post-header article-header headline entry-title post-title title articleHead",
    "outer": "site page wrapper container wrap row col-md layout outer main page-wrap siteWrapper content-area inner app root",
    "comments": """comments comment comment-list commentlist disqus_thread discussion replies responses respond fb-comments reader-comments
        comments-area user-comments comment-section reply feedback remarks opinions""",
    "nav": """nav navigation menu navbar breadcrumbs breadcrumb topnav main-menu mainMenu links pagination pager toc tabs site-nav mw-navigation
        catlinks navbox tags skip-links""",
    "header": "header masthead top site-header logo branding topbar page-header pageTop",
    "footer": "footer copyright colophon bottom site-footer legal printfooter imprint pageFooter",
    "side": "sidebar side widget aside sidebar-right rail leftColumn right-column secondary related recommended more-stories trending popular",
    "ad": "ad ads advert advertisement sponsored sponsor promo banner adsense ad-slot promotion teaser adBox",
    "notice": "cookie consent notice alert gdpr cookie-consent popup modal overlay site-notice siteNotice privacy-banner message warning",
    "form": "search newsletter subscribe signup login search-form contact-form poll share social share-buttons sharing follow",
}

ARTICLES = """\
<article keep><h1>{line}</h1>{body}</article>
<article keep><h1>{line}</h1><p><b>{text}<br><p>{text}</p>{body}</article>
<article {as-main} keep><header><h1>{line}</h1></header>{body}{inset}</article>
<article {as-main} keep><header {as-title}><h1 {as-title}>{line}</h1></header><div {as-main}>{body}</div></article>
<div {as-main} keep><div {as-title}><h2>{line}</h2></div>{body}</div>
<main keep><h1>{line}</h1>{body}</main>
<main><div {as-main} keep><h2>{line}</h2>{body}</div>{extra}</main>
<div {as-main} keep><h1>{line}</h1>{body}{inset}{body}</div>
<div {as-main} keep>{body}<h2>{line}</h2>{body}</div>
<div {as-any}><div {as-main} keep><h1>{line}</h1>{body}</div>{extra}</div>
<section {as-main} keep><h1>{line}</h1>{body}</section>
<div {as-any}><article keep><h1>{line}</h1>{body}</article>{extra}</div>
<article keep><p>{line}</p></article>
<article keep>{text}</article>
<div keep><h1>{line}</h1><div>{text}</div><div>{text}</div>{body}</div>
<div keep><div>{line}</div><div>{text}</div><div>{text}</div><div>{text}</div></div>
<div {as-any} keep><h2>{line}</h2>{text}<br><br>{text}<br><br>{text}</div>
<div {as-any} keep>{text}<p>{text}</p>{body}</div>
<div {as-any}><div {as-any}><div {as-any} keep><h1>{line}</h1><p>{text}</p>{body}</div></div>{extra}</div>
<h1 keep>{line}</h1><p keep>{text}</p><p keep>{text}</p><p keep>{text}</p>
<h2 keep>{line}</h2><p keep>{text}</p><ul keep><li>{line}</li><li>{text}</li></ul><p keep>{text}</p>
<table><tr><td drop>{anchors}</td><td keep><h1>{line}</h1><p>{text}</p>{body}</td><td drop>{anchors}</td></tr></table>
<table {as-any}><tr><td colspan="2" drop>{anchors}</td></tr><tr><td drop><ul>{links}</ul></td><td keep>{text}<p>{text}</p>{body}</td></tr></table>
<center><table><tr><td keep>{text}<br><br>{text}</td></tr></table></center>
<div {as-main}><h1 keep>{line}</h1><div {as-main} keep><p>{text}</p>{inset}<h2>{line}</h2><p>{text}</p><p>{text}</p>{body}</div><div {as-nav} drop>{anchors}</div></div>
<div {as-main} keep><h2>{line}</h2><div {as-any}>{line}</div><div {as-main}>{body}<p>{text}</p></div>{inset}</div>
<div {as-main}><div {as-main} keep><p>{text}</p>{body}</div><div {as-comments} drop><h3>{few}</h3>{remarks}</div></div>
<article keep><h1>{line}</h1><p>{text}</p>{body}<section {as-comments} drop><h3>{few}</h3>{remarks}</section></article>
""".splitlines()

BODIES = """\
<p>{text}</p>
<p>{text}</p><p>{text}</p><p>{text}</p>
<p>{line}</p>
<h2>{line}</h2><p>{text}</p>
<ul><li>{line}</li><li>{line}</li><li>{text}</li></ul>
<ol><li>{text}</li><li>{text}</li></ol>
<blockquote><p>{text}</p></blockquote>
<p>{text} <a href="/x">{few}</a> {text}</p>
<p><a href="/x">{few}</a> {text} <a href="/x">{few}</a>, <a href="/x">{few}</a> {line}</p>
<table><tr><th>{few}</th><th>{few}</th></tr><tr><td>{few}</td><td>{line}</td></tr></table>
<table {as-any}><tbody><tr><th>{few}</th><td>{few}</td></tr><tr><th>{few}</th><td>{line}</td></tr></tbody></table>
<pre>{text}</pre>
<figure><img src="x.png"><figcaption>{line}</figcaption></figure>
<div><p>{text}</p></div>
<div {as-any}><p>{text}</p><p>{text}</p></div>
<section><h2>{line}</h2><p>{text}</p><p>{text}</p></section>
<dl><dt>{few}</dt><dd>{text}</dd><dt>{few}</dt><dd>{line}</dd></dl>
""".splitlines()

INSETS = """\
<div {as-ad} drop>{line}</div>
<div {as-form} drop><a href="/s">{few}</a> <a href="/t">{few}</a></div>
<aside {as-side} drop><h3>{few}</h3><ul><li><a href="/r">{line}</a></li></ul></aside>
<div {as-ad} drop><p>{text}</p></div>
<form {as-form} drop><label>{line}</label><button>{few}</button></form>
<div {as-nav} drop><h2>{few}</h2><ul>{links}</ul></div>
""".splitlines()

EXTRAS = """\
<nav drop><ul>{links}</ul></nav>
<div drop><ul>{links}</ul></div>
<div drop>{anchors}</div>
<div {as-nav} drop><ul>{links}</ul></div>
<div {as-nav} drop>{anchors}</div>
<ul {as-nav} drop>{links}</ul>
<header drop><a href="/">{few}</a><p>{line}</p></header>
<div {as-header} drop><div>{few}</div><ul>{links}</ul></div>
<div {as-header} drop><a href="/">{few}</a> {line}</div>
<aside drop><h3>{few}</h3><p>{text}</p></aside>
<aside {as-side} drop><h3>{few}</h3><ul>{links}</ul><p>{text}</p></aside>
<div {as-side} drop><div><p>{text}</p><p>{text}</p></div></div>
<div {as-side} drop><h3>{few}</h3><ul>{links}</ul></div>
<div class="ad" drop>{text}</div>
<div class="ad" drop>{line}</div>
<div {as-ad} drop><p>{text}</p></div>
<div {as-ad} drop><a href="/b">{line}</a></div>
<div {as-notice} drop><p>{text}</p><button>{few}</button></div>
<div {as-notice} role="alert" drop><p>{text}</p></div>
<div {as-notice} drop>{text}</div>
<form drop><label>{few}</label><select><option>{few}<option>{few}</select><button>{few}</button></form>
<form {as-form} drop><label>{line}</label><p>{text}</p></form>
<div {as-form} drop><p>{text}</p><form><button>{few}</button></form></div>
""".splitlines()

ENDINGS = """\
<footer drop>&copy; {few} &middot; {text}</footer>
<footer drop><p>{line}</p><ul>{links}</ul></footer>
<div {as-footer} drop><p>{text}</p></div>
<div {as-footer} drop>&copy; {line} {anchors}</div>
<div drop>{anchors}</div>
<section {as-comments} drop><h2>{few}</h2>{remarks}</section>
<div {as-comments} drop><h3>{few}</h3>{remarks}</div>
<div {as-comments} drop>{remarks}<form><textarea></textarea><button>{few}</button></form></div>
<ol {as-comments} drop><li><article class="comment"><p>{text}</p></article></li></ol>
<ul {as-comments} drop><li><b>{few}</b><p>{text}</p></li><li><p>{text}</p></li></ul>
""".splitlines()

REMARKS = """\
<div {as-comments}><p>{text}</p></div>
<div {as-any}><b>{few}</b><p>{text}</p></div>
<div><a href="/u">{few}</a><div>{text}</div></div>
<article {as-comments}><header>{few}</header><p>{text}</p></article>
<p>{text}</p>
<ul><li {as-comments}><b>{few}</b><p>{line}</p></li></ul>
""".splitlines()

PAGES = """\
<html><head><title>{line}</title></head><body>{extra}{extra}{extra}{article}{ending}{ending}</body></html>
<html><body>{extra}{article}{extra}{ending}</body></html>
<html><body {as-any}><div {as-any}>{extra}{extra}<div {as-any}>{article}{extra}</div>{ending}</div></body></html>
<html><body><div {as-outer}>{extra}{extra}<div {as-outer}>{article}{ending}</div>{ending}</div></body></html>
<html><body><div {as-outer}>{extra}<div {as-outer}><div {as-outer}>{article}</div>{extra}</div></div>{ending}</body></html>
<html><body><div>{extra}</div><div>{article}</div><div>{ending}</div></body></html>
""".splitlines()


def made_up_pages(n: int, seed: int = 0) -> list[str]:
    """n labelled pages, the same for every call."""
    rng = random.Random(seed)

    def words(low, high):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def some(fragments, low, high):
        return "".join(filled(rng.choice(fragments)) for _ in range(rng.randint(low, high)))

    def named(names):
        name = rng.choice(names.split()) if names else words(1, 2)
        return rng.choice(['class="{0}"', 'id="{0}"', 'class="{1} {0}"', 'class="{0} {1}"', 'id="{1}" class="{0}"']).format(name, words(1, 1))

    parts = {
        "few": lambda: words(1, 3), "line": lambda: words(3, 14) + rng.choice([".", ""]),
        "text": lambda: ". ".join(words(2, 18) + ", " + words(1, 9) for _ in range(rng.randint(1, 9))) + ".",
        "links": lambda: "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 9))),
        "anchors": lambda: rng.choice([" ", " | ", "<br>"]).join(f'<a href="/x">{words(1, 3)}</a>' for _ in range(rng.randint(2, 9))),
        "body": lambda: some(BODIES, 1, 5), "inset": lambda: some(INSETS, 0, 1), "extra": lambda: some(EXTRAS, 0, 2),
        "ending": lambda: some(ENDINGS, 0, 2), "remarks": lambda: some(REMARKS, 1, 5), "article": lambda: filled(rng.choice(ARTICLES)),
        "as-any": lambda: rng.choice(["", named("")]),
    } | {"as-" + kind: lambda names=names: named(names) for kind, names in NAMES.items()}

    def filled(fragment):
        return re.sub(r"\{([\w-]+)\}", lambda m: parts[m[1]](), fragment)

    return [filled(rng.choice(PAGES)) for _ in range(n)]
