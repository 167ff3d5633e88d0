"""Labelled pages to train the main-text model on.

The pages are made up: common page layouts, filled with invented words. ``data-part="main"``
marks the elements whose text belongs to the article; the model never sees that mark.
"""

from __future__ import annotations

import random

PAGES = 240

_MAIN = ["article", "main", "div class='content'", "div class='post-body'", "div id='article'", "div class='entry-content'",
         "section class='story'", "div class='article-text'", "div role='main'", "div class='main-content'", "section",
         "div", "div class='page'", "td class='text'"]
_OTHER = ["nav", "header", "footer", "aside", "form", "div class='ad'", "div class='ads banner'", "div class='sidebar'",
          "div id='sidebar'", "div class='cookie-notice'", "div class='cookie consent'", "div class='notice'",
          "div role='alert'", "div class='promo'", "div class='sponsored'", "div class='advert'", "div class='advertisement'",
          "div id='comments'", "section class='comments'", "div class='comment'", "ol class='commentlist'", "ul class='menu'",
          "div class='nav'", "div class='breadcrumb'", "div role='navigation'", "div class='related'", "div class='share social'",
          "div class='newsletter subscribe'", "div class='popup modal'", "div class='widget'", "div id='footer'",
          "div class='header'", "div class='site-header masthead'", "div class='copyright'", "div class='login'",
          "div class='search'", "div class='tags'", "div class='pagination pager'", "div class='reply respond'",
          "div class='gdpr privacy'", "div class='menu'", "div class='topbar toolbar'", "div class='links'"]
_INSIDE = ["aside", "div class='ad'", "div class='share'", "div class='related'", "div class='advert'", "form",
           "div class='newsletter'", "section class='comments'", "div class='comments'", "nav", "footer", "div class='promo'"]

_INLINE_ADVERTS = ["span class='ad'", "a class='sponsored' href='#'", "ins class='ads'", "b class='promo'"]


def _words(rng: random.Random, low: int, high: int) -> str:
    word = lambda: "".join(rng.choice(("ta", "ri", "mo", "sel", "ken", "du", "va", "lo")) for _ in range(rng.randint(1, 4)))
    text = [word() for _ in range(rng.randint(low, high))]
    return " ".join(text).capitalize() + rng.choice((".", ".", ".", "", "!", "?"))


def _element(opening: str, inner: str, part: str = "") -> str:
    mark = f" data-part='{part}'" if part else ""
    return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"


def _aside(rng: random.Random, opening: str) -> str:
    """A block that isn't part of the article: links, or text that may be as long as a paragraph."""
    kind = rng.random()
    if kind < 0.4:
        inner = "<ul>" + "".join(f"<li><a href='#'>{_words(rng, 1, 3)}</a></li>" for _ in range(rng.randint(2, 6))) + "</ul>"
    elif kind < 0.7:
        inner = _words(rng, 2, 40)
    else:
        inner = "".join(f"<p>{_words(rng, 2, 40)}</p>" for _ in range(rng.randint(1, 3)))
    return _element(opening, inner, "other")


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 1, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 7)):
        kind = rng.random()
        if kind < 0.08:
            advert = _element(rng.choice(_INLINE_ADVERTS), _words(rng, 1, 12), "other")
            parts.append(f"<p>{_words(rng, 1, 80)} {advert} {_words(rng, 1, 30)}</p>" if kind < 0.04 else advert)
        elif kind < 0.75:
            parts.append(f"<p>{_words(rng, 1, 80)}</p>")
        elif kind < 0.85:
            parts.append(rng.choice(("<h2>{}</h2>", "<h3>{}</h3>", "<blockquote>{}</blockquote>", "<pre>{}</pre>"))
                         .format(_words(rng, 1, 20)))
        elif kind < 0.92:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, 1, 15)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
        else:
            parts.append(f"<table><tr><td>{_words(rng, 1, 6)}</td><td>{_words(rng, 1, 6)}</td></tr></table>")
    if rng.random() < 0.3:
        parts.insert(rng.randint(0, len(parts)), _aside(rng, rng.choice(_INSIDE)))
    return _element(rng.choice(_MAIN), "".join(parts), "main")


def labelled_pages(count: int = PAGES, seed: int = 11) -> list[str]:
    """``count`` pages: blocks around an article, in varying order and number."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_aside(rng, rng.choice(_OTHER)) for _ in range(rng.randint(0, 4))]
        after = [_aside(rng, rng.choice(_OTHER)) for _ in range(rng.randint(0, 4))]
        body = "".join([*before, _article(rng), *after])
        pages.append(f"<html><body>{_element('div', body) if rng.random() < 0.3 else body}</body></html>")
    return pages
