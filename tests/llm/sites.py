"""HTML fixtures for common site layouts, each paired with its expected article text blocks.

All pages and reader comments are synthetic.
"""

TITLE = "Harbour reopens after repairs"
LEAD = "The harbour reopened on Monday after a winter of repairs, and the first ferry was on time."
COSTS = (
    "Engineers replaced the old piers. The work cost less than planned, the council said. "
    * 2
)
COSTS += "A report is due in May."
CLOSE = "Fares stay as they are."
BLOCKS = [TITLE, LEAD, COSTS, CLOSE]

_HEADLINE = f"<h1>{TITLE}</h1>"
_BODY = f"<p>{LEAD}</p><p>{COSTS}</p><p>{CLOSE}</p>"
_READER_COMMENT = (
    "I have lived here all my life and have never seen such a waste of money. " * 6
)
_ABOUT = "The Post has covered the coast and its islands since 1902, and is owned by its readers."
_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
_MENU = f"<ul>{_LINKS}</ul>"
_HEADER = f'<header><a href="/">The Post</a><nav>{_MENU}</nav></header>'
_FOOTER = "<footer><p>&copy; The Post. All rights reserved.</p></footer>"
_CARD = f'<article><h3><a href="/other">Another story</a></h3><p>{_ABOUT}</p></article>'


def _wrap_page(content: str) -> str:
    return f"<html><body>{_HEADER}{content}{_FOOTER}</body></html>"


def _article_page_with(snippet: str) -> str:
    body = _BODY.replace("</p>", f"</p>{snippet}", 1)
    return _wrap_page(f"<article>{_HEADLINE}{body}</article>")


_ARTICLE_LAYOUTS = {
    "blog": _wrap_page(
        f"""<div id="content" class="site-content"><main class="site-main">
        <article class="post type-post category-social tag-legal comments-open hentry">
        <header class="entry-header">{_HEADLINE}</header><div class="entry-content">{_BODY}</div>
        <footer class="entry-footer">Posted in <a href="/c">Coast</a></footer></article>
        <div id="comments" class="comments-area"><h2>One thought</h2><ol class="comment-list">
        <li class="comment"><article class="comment-body"><div class="comment-content">
        <p>{_READER_COMMENT}</p></div></article></li></ol></div></main></div>"""
    ),
    "layout classes": _wrap_page(
        f"""<div class="layout with-sidebar"><div class="post no-ads">
        <h2>{TITLE}</h2>{_BODY}</div><div class="sidebar"><p>{_ABOUT}</p></div></div>"""
    ),
    "body behind a paywall": _wrap_page(
        f'<article>{_HEADLINE}<div class="article-body paywall">{_BODY}</div></article>'
    ),
    "headline in a banner": _wrap_page(
        f"""<section class="hero banner">{_HEADLINE}</section>
        <div class="container has-sidebar"><div class="story">{_BODY}</div>
        <aside><p>{_ABOUT}</p></aside></div>"""
    ),
    "teaser cards": _wrap_page(
        f"<main><article>{_HEADLINE}{_BODY}</article><section>{_CARD * 6}</section></main>"
    ),
    "run-together names": f"""<div id="topnav">{_MENU}</div><div id="maincontent">{_HEADLINE}
        {_BODY}<div class="adbox"><p>{_ABOUT}</p></div>
        <div id="usercomments"><p>{_READER_COMMENT}</p></div></div><div id="pagefooter">{_ABOUT}</div>""",
    "generated classes": f"""<div class="css-1a"><div class="css-2b">{_MENU}</div>
        <div class="css-3c"><div>{_HEADLINE}</div><div>{_BODY}</div></div><div class="css-4d">
        <h3>3 comments</h3>{f'<div><a href="/u">kim</a><p>{_READER_COMMENT}</p></div>' * 3}</div></div>""",
    "long thread": _wrap_page(
        f"""<article>{_HEADLINE}{_BODY}</article><div id="disqus_thread">
        {f'<div class="post"><b>kim</b><div class="post-body"><p>{_READER_COMMENT}</p></div></div>' * 40}
        </div>"""
    ),
    "page in a form": f"""<form id="page"><div class="menu">{_MENU}</div><div class="content">
        <h2>{TITLE}</h2>{_BODY}</div><div class="footer">{_ABOUT}</div></form>""",
    "site name as headline": f"""<div id="header"><h1>The Post</h1><p>{_ABOUT}</p></div>
        <div id="main"><h2>{TITLE}</h2>{_BODY}</div><div id="footer">{_ABOUT}</div>""",
    "landmark roles": f"""<div role="banner">The Post</div><div role="main">{_HEADLINE}{_BODY}
        </div><div role="complementary"><p>{_READER_COMMENT}</p></div>
        <div role="alertdialog"><p>{_ABOUT}</p></div>""",
    "paragraphs by line breaks": _wrap_page(
        f'<div class="text">{_HEADLINE}{LEAD}<br><br>{COSTS}<br />\n<br />{CLOSE}</div>'
    ),
    "labelled advert": _article_page_with(
        f'<div aria-label="Advertisement"><p>{_ABOUT}</p></div>'
    ),
    "advert slot": _article_page_with(f'<div data-ad-slot="17"><p>{_ABOUT}</p></div>'),
    "component names": _article_page_with(
        f'<div data-component="newsletter-box"><p>{_ABOUT}</p></div>'
    ),
    "call to action": _article_page_with(
        f'<div class="cta"><p>{_ABOUT}</p><a href="/join">Join</a></div>'
    ),
    "signup without a form": _article_page_with(
        f"<div><p>{_ABOUT}</p><input><button>Join</button></div>"
    ),
    "table of contents": _article_page_with(
        f'<div class="toc"><h2>Contents</h2>{_MENU}</div>'
    ),
    "hidden from readers": _article_page_with(
        f'<div aria-hidden="true"><p>{_ABOUT}</p></div>'
    ),
    "hidden by class": _article_page_with(f'<p class="hidden">{_ABOUT}</p>'),
    "fallback texts": _article_page_with(
        "<canvas>No canvas</canvas><object>No plugin</object>"
    ),
    "sponsored paragraph": _article_page_with(f'<p class="sponsored">{_ABOUT}</p>'),
    "comments in german": _article_page_with(
        f'<div class="kommentare"><p>{_READER_COMMENT}</p></div>'
    ),
    "advert in spanish": _article_page_with(
        f'<div class="publicidad"><p>{_ABOUT}</p></div>'
    ),
    "inline furniture": _article_page_with("").replace(
        "on Monday",
        'on <local-time>Monday</local-time><span class="sr-only"> (opens a <b>window</b>)</span>'
        '<button>Copy</button><span style="display:none">2 May</span>',
    ),
}
_STEPS = [f"Step {number}" for number in range(30)]
SITES = {name: (page, BLOCKS) for name, page in _ARTICLE_LAYOUTS.items()} | {
    "mostly a list": (
        _wrap_page(f"<article>{_HEADLINE}<ol><li>{'<li>'.join(_STEPS)}</ol></article>"),
        [TITLE, *_STEPS],
    ),
    "manual": (
        _wrap_page(
            f"""<main>{_HEADLINE}<section id="search"><h2>Search</h2><p>{LEAD}</p></section>
            <h2 id="legal-notice">Legal notice</h2><p>{COSTS}</p></main>"""
        ),
        [TITLE, "Search", LEAD, "Legal notice", COSTS],
    ),
    "quotation and figure": (
        _article_page_with("""<blockquote>We are glad.</blockquote>
            <figure><img src="a.jpg"><figcaption>The new pier</figcaption></figure>"""),
        [TITLE, LEAD, "We are glad.", "The new pier", COSTS, CLOSE],
    ),
    "paragraph full of links": (
        _article_page_with(
            '<p>See <a href="/r">the report of the council</a> or <a href="/m">its map</a>.'
        ),
        [TITLE, LEAD, "See the report of the council or its map.", COSTS, CLOSE],
    ),
    "one line among long comments": (
        _wrap_page(f"""<div class="post">{_HEADLINE}<p>{CLOSE}</p></div>
            <div class="comments">{f"<p>{_READER_COMMENT}</p>" * 30}</div>"""),
        [TITLE, CLOSE],
    ),
}
