"""Labelled example pages for training the main-text model.

The pages are made up: layouts that common site templates share, with filler
words.  Elements that belong to the main text carry the attribute ``main``.
"""

from __future__ import annotations

import random

ARTICLES = ['article', 'main', 'div class="post-content"', 'div id="content"', 'section class="entry"',
            'div class="article-body"', 'div class="story text"']
TOP = ['header', 'nav', 'div class="menu"', 'div id="header"', 'ul class="breadcrumb"', 'div class="navbar top"',
       'div class="cookie-notice"', 'div class="banner"', 'div class="ad"', 'aside class="notice"', 'form class="search"']
INSIDE = ['div class="ad"', 'aside', 'div class="share social"', 'div class="advert sponsored"', 'nav class="toc"',
          'div class="related links"', 'div class="newsletter subscribe"', 'form']
BELOW = ['footer', 'div id="footer"', 'div class="sidebar"', 'aside class="widget"', 'section id="comments"',
         'div class="comments"', 'ol class="comment-list"', 'div class="related"', 'div class="promo"',
         'div class="copyright legal"', 'form class="reply"']


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 9)))
                    for _ in range(rng.randint(least, most))).capitalize() + "."


def _element(tag: str, inner: str, main: bool = False) -> str:
    return f"<{tag}{' main' * main}>{inner}</{tag.split()[0]}>"


def _other(rng: random.Random, tag: str) -> str:
    links = "".join(_element("li", _element(f'a href="/{n}"', _words(rng, 1, 4))) for n in range(rng.randint(2, 7)))
    prose = "".join(_element(rng.choice(["p", "div", "span"]), _words(rng, 3, 40)) for _ in range(rng.randint(1, 4)))
    return _element(tag, rng.choice([_element("ul", links), prose, _words(rng, 2, 20), links + prose]))


def _phrase(rng: random.Random, least: int, most: int, linked: float) -> str:
    """Words of which about the share ``linked`` lies in links."""
    if rng.random() > linked:
        return _words(rng, least, most)
    link = _element(f'a href="/{rng.randint(1, 99)}"', _words(rng, least, most))
    return rng.choice([link, f"{_words(rng, 1, 5)} {link} {_words(rng, 1, 5)}"])


def _part(rng: random.Random) -> str:
    """Something that belongs to an article: paragraphs, headings, lists and captions, with or without links."""
    kind = rng.random()
    if kind < 0.7:
        return _element("p", _phrase(rng, 1, 90 if rng.random() < 0.8 else 6, 0.3), True)
    if kind < 0.82:
        return _element(rng.choice(["h2", "h3", "blockquote", "pre"]), _phrase(rng, 2, 20, 0.4), True)
    if kind < 0.96:
        linked = rng.choice([0, 1])
        items = "".join(_element("li", _phrase(rng, 2, 15, linked), True) for _ in range(rng.randint(1, 6)))
        return _element(rng.choice(["ul", "ol"]), items, True)
    caption = _element(rng.choice(["figcaption", 'div class="caption"', 'p class="caption"']), _phrase(rng, 2, 15, 0.2), True)
    return rng.choice([caption, _element("figure", f"<img>{caption}", True)])


def labelled_pages(count: int = 240, seed: int = 7) -> list[str]:
    """``count`` pages, the same for the same seed.

    What holds the article and other things alike isn't main text itself.
    """
    rng, pages = random.Random(seed), []
    for _ in range(count):
        blocks = [_element("h1", _phrase(rng, 3, 9, 0.2), True)]
        blocks += [_other(rng, rng.choice(INSIDE)) if rng.random() < 0.08 else _part(rng) for _ in range(rng.randint(1, 9))]
        body = "".join(blocks)
        if rng.random() < 0.9:
            body = _element(rng.choice(ARTICLES), body, True)
        if rng.random() < 0.4:
            body = _element(rng.choice(["div", 'div class="wrapper"', 'div id="page"']), body)
        top = "".join(_other(rng, t) for t in rng.sample(TOP, rng.randint(1, 4)))
        below = "".join(_other(rng, t) for t in rng.sample(BELOW, rng.randint(1, 4)))
        pages.append(f"<html><body>{top}{body}{below}</body></html>")
    return pages
