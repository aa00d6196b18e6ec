"""Labelled web pages to learn page structure from.

The pages are made up: usual page parts in usual places, with filler words for text.
data-main="1" marks main content and data-main="0" what is not; elements without a mark
are like their parent.
"""

from __future__ import annotations

import random

# Names that sites give to the element around an article.
MAIN = "article content post entry story main body text blog news".split()
# Names of other page parts, as whole attribute values.
OTHER = [
    "ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "sidebar", "widget", "related",
    "recommended", "comments", "comment", "comment-list", "discussion", "replies", "disqus", "reader-comments",
    "cookie-notice", "notice", "consent", "gdpr", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup",
    "share", "social", "menu", "navbar", "nav", "navigation", "breadcrumb", "breadcrumbs", "pagination",
    "site-header", "header", "masthead", "topbar", "site-footer", "footer", "copyright", "login", "search",
    "tags", "author-bio", "paywall", "toolbar", "skip-link", "teasers", "teaser", "trending", "popular",
]
_WORDS = "the river and its towns have long been known for trade in wool salt timber or glass".split()


def _text(rng: random.Random, low: int, high: int) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randint(low, high))).capitalize() + "."


def _links(rng: random.Random) -> str:
    return "<ul>" + "".join(f'<li><a href="/{i}">{_text(rng, 1, 3)}</a></li>' for i in range(rng.randint(2, 6))) + "</ul>"


def _other(rng: random.Random, name: str) -> str:
    """A page part that is no main content; some hold whole sentences."""
    inside = rng.choice([_links(rng), f"<p>{_text(rng, 4, 40)}</p>", _text(rng, 2, 15), f"<h3>{_text(rng, 1, 3)}</h3><p>{_text(rng, 5, 50)}</p><p>{_text(rng, 5, 50)}</p>"])
    tag = rng.choice(["div", "div", "section", "aside"])
    return f'<{tag} {rng.choice(["class", "id"])}="{name}" data-main="0">{inside}</{tag}>'


def _unknown(rng: random.Random) -> str:
    """A name that says nothing."""
    return "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7))


def _inline(rng: random.Random) -> str:
    """A paragraph with a named part: usually text like the rest, now and then an advert."""
    ad = rng.random() < 0.4
    name = rng.choice(["ad", "advert", "sponsored", "promo", "share"]) if ad else _unknown(rng)
    tag = "span" if ad else rng.choice(["span", "a", "em", "b"])
    mark = ' data-main="0"' if ad else ""
    return f'<p>{_text(rng, 3, 30)} <{tag} class="{name}"{mark}>{_text(rng, 1, 9)}</{tag}> {_text(rng, 3, 30)}</p>'


def _article(rng: random.Random, inner: str) -> str:
    parts = [f"<h1>{_text(rng, 3, 9)}</h1>"]
    for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 7, 30])):
        parts.append(
            rng.choices(
                [
                    f"<p>{_text(rng, 1, 90)}</p>",
                    f"<h2>{_text(rng, 1, 6)}</h2>",
                    f"<ul><li>{_text(rng, 2, 12)}</li><li>{_text(rng, 2, 12)}</li></ul>",
                    f"<blockquote><p>{_text(rng, 5, 30)}</p></blockquote>",
                    f"<pre>{_text(rng, 3, 20)}</pre>",
                    f"<table><tr><td>{_text(rng, 1, 3)}</td><td>{_text(rng, 1, 3)}</td></tr></table>",
                    f"<figure><figcaption>{_text(rng, 3, 9)}</figcaption></figure>",
                    f'<p><a href="/x">{_text(rng, 2, 6)}</a></p>',
                    f"<div>{_text(rng, 10, 60)}</div>",
                    _inline(rng),
                    f'<aside data-main="0"><p>{_text(rng, 3, 40)}</p></aside>',
                    f'<footer data-main="0">{rng.choice(["<p>%s</p>", "%s"]) % _text(rng, 2, 20)}</footer>',
                ],
                [12, 2, 1, 1, 0.5, 0.5, 0.5, 0.5, 1, 2, 1.5, 0.5],
            )[0]
        )
    parts.insert(rng.randint(1, len(parts)), inner)
    return "".join(parts)


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    """Pages that together use every name above, several times each."""
    rng = random.Random(seed)
    pages = []
    for i in range(count):
        others = [_other(rng, OTHER[(5 * i + k) % len(OTHER)]) for k in range(5)]
        # Now and then a long run of very short paragraphs, as in lyrics or dialogue.
        short = "".join(f"<p>{_text(rng, 1, 2)}</p>" for _ in range(200)) if i % 25 == 0 else ""
        form = f'<form data-main="0">{rng.choice(["<p>%s</p>", "%s", "<div>%s</div>"]) % _text(rng, 1, 9)}<button>{_text(rng, 1, 1)}</button></form>'
        body = _article(rng, short + [others[0], others[0], "", others[0] + form][i % 4])
        name = MAIN[i % len(MAIN)]
        main = [
            f'<article data-main="1">{body}</article>',
            f'<main data-main="1">{body}</main>',
            f'<div class="{name}" data-main="1">{body}</div>',
            f'<div id="{name}" data-main="1"><div>{body}</div></div>',
            f'<main data-main="1"><article class="{name}">{body}</article></main>',
            f'<div class="{_unknown(rng)}" data-main="1">{body}</div>',
            body,
        ][i % 7]
        # Without an element around it, the article stands in the body itself.
        bare = ' data-main="1"' if i % 7 == 6 else ""
        unknown = f'<div class="{_unknown(rng)}" data-main="0">{_links(rng)}</div>' if i % 3 == 0 else ""
        top = unknown + rng.choice(["", f'<header data-main="0"><h2>{_text(rng, 1, 3)}</h2></header>', f'<header data-main="0"><nav>{_links(rng)}</nav></header>'])
        pages.append(
            f'<html><body{bare}>{top}<nav data-main="0">{_links(rng)}</nav>{others[1]}{others[2]}{main}{others[3]}{form if i % 2 else ""}'
            f'<aside data-main="0"><p>{_text(rng, 3, 30)}</p></aside>{others[4]}'
            f'<footer data-main="0"><p>{_text(rng, 2, 12)}</p>{_text(rng, 1, 8)}</footer></body></html>'
        )
    return pages
