"""Labelled pages to train the extraction of main text.

The pages are made up: common page layouts, filled with random words.  The
elements that hold the article carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

_SYLLABLES = "ba co den er fi gu ha in jo ka lo mi nu or pa qui ra si ton ur va wen xi yo za".split()
# Names that authors give to the parts of a page.
_MENU = "menu nav navigation navbar topnav breadcrumb breadcrumbs toc pagination pager tabs links".split()
_HEAD = "header masthead banner top logo branding site-header page-header".split()
_FOOT = "footer copyright legal bottom site-footer colophon imprint".split()
_SIDE = "sidebar aside widget related recommended popular trending more-stories teaser secondary".split()
_NOTE = "cookie cookies consent notice alert banner-notice gdpr popup modal subscribe newsletter promo paywall".split()
_ADVERT = "ad ads advert advertisement sponsored sponsor adbox promo-box".split()
_SHARE = "share social sharing follow tags meta byline-tools actions toolbar".split()
_COMMENT = "comments comment-list discussion replies responses disqus reader-comments feedback".split()
_MAIN = ("content article post entry story main body text article-body post-content entry-content story-body "
         "main-content page-content").split()


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def _sentences(rng: random.Random, n: int) -> str:
    return " ".join(_words(rng, rng.randint(3, 18)).capitalize() + rng.choice("....!?") for _ in range(n))


def _links(rng: random.Random) -> str:
    items = [f'<a href="/x">{_words(rng, rng.randint(1, 3))}</a>' for _ in range(rng.randint(2, 8))]
    return rng.choice(["<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>", " | ".join(items),
                       "".join(f"<div>{i}</div>" for i in items)])


def _named(rng: random.Random, tag: str, names: list[str], inner: str, often: float = 0.7) -> str:
    """An element, usually with a telling class or id; plain div elements always have one."""
    attribute = f' {rng.choice(["class", "class", "id"])}="{rng.choice(names)}"'
    return f"<{tag}{attribute if tag == 'div' or rng.random() < often else ''}>{inner}</{tag}>"


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, rng.randint(1, 9)).capitalize()}{rng.choice(['', '.'])}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p>{_sentences(rng, rng.choice([1, 1, 2, 4, 8]))}</p>")
        elif kind < 0.83:
            parts.append(f"<h2>{_words(rng, rng.randint(1, 6)).capitalize()}</h2>")
        elif kind < 0.89:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, rng.randint(1, 12))}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.93:
            parts.append(f"<blockquote><p>{_sentences(rng, 2)}</p></blockquote>")
        elif kind < 0.96:
            parts.append("<table>" + "".join(f"<tr><td>{_words(rng, 2)}</td><td>{rng.randint(1, 99)}</td></tr>"
                                             for _ in range(3)) + "</table>")
        else:
            parts.append(f'<p>{_sentences(rng, 1)} <a href="/y">{_words(rng, 2)}</a> {_sentences(rng, 1)}</p>')
    return "".join(f"<div data-main>{p}</div>" if rng.random() < 0.1 else p.replace(">", " data-main>", 1) for p in parts)


def _comment(rng: random.Random) -> str:
    prose = f"<p>{_sentences(rng, rng.randint(1, 4))}</p>"
    named = _named(rng, rng.choice(["article", "div", "li"]), ["comment", "reply", "comment-body"],
                   f"<b>{_words(rng, 1)}</b> {prose}")
    return rng.choice([prose, f"<article>{prose}</article>", named, named])


def _clutter(rng: random.Random, place: str) -> str:
    """One part around or inside the article that does not belong to it."""
    prose = f"<p>{_sentences(rng, rng.randint(1, 3))}</p>"
    bare = _sentences(rng, rng.randint(1, 2))
    choices = {
        "before": [
            lambda: _named(rng, rng.choice(["nav", "nav", "div"]), _MENU, _links(rng)),
            lambda: _named(rng, rng.choice(["header", "div"]), _HEAD, _words(rng, 3) + _links(rng)),
            lambda: _named(rng, "div", _NOTE, rng.choice([prose, bare]) + "<button>ok</button>"),
            lambda: _named(rng, "div", _ADVERT, rng.choice([prose, bare])),
        ],
        "inside": [
            lambda: _named(rng, "div", _ADVERT, rng.choice([prose, bare])),
            lambda: _named(rng, "div", _SHARE, _links(rng)),
            lambda: _named(rng, rng.choice(["aside", "div"]), _SIDE, rng.choice([prose, _links(rng)])),
            lambda: _named(rng, rng.choice(["form", "div"]), _NOTE, f"<label>{_words(rng, 2)}</label><input>{bare}"),
        ],
        "after": [
            lambda: _named(rng, rng.choice(["aside", "div"]), _SIDE, f"<h3>{_words(rng, 2)}</h3>" + rng.choice([prose, _links(rng)])),
            lambda: _named(rng, rng.choice(["section", "div"]), _COMMENT, f"<h3>{_words(rng, 2)}</h3>" * rng.randint(0, 1)
                           + "".join(_comment(rng) for _ in range(rng.randint(1, 4))), 1.0),
            lambda: f"<form><p>{bare}</p><label>{_words(rng, 1)}</label><input><button>{_words(rng, 1)}</button></form>",
            lambda: _named(rng, "div", _ADVERT, rng.choice([prose, bare])),
            lambda: _named(rng, "div", _NOTE, rng.choice([prose, bare])),
        ],
    }
    return rng.choice(choices[place])()


def labelled_pages(n: int = 500, seed: int = 3) -> list[str]:
    """``n`` pages of varied layout."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        article = _article(rng)
        if rng.random() < 0.4:
            article += _clutter(rng, "inside") + _article(rng)
        tag = rng.choice(["article", "article", "main", "div", "div", "section"])
        inner = article if rng.random() < 0.12 else _named(rng, tag, _MAIN, article, 0.5)
        if rng.random() < 0.3:
            inner = _named(rng, rng.choice(["main", "div"]), _MAIN + ["wrapper", "container", "page"], inner)
        before = "".join(_clutter(rng, "before") for _ in range(rng.randint(0, 4)))
        after = "".join(_clutter(rng, "after") for _ in range(rng.randint(0, 4)))
        foot = _named(rng, rng.choice(["footer", "footer", "div"]), _FOOT,
                      rng.choice(["&copy; ", ""]) + rng.choice([_words(rng, 4), _sentences(rng, 1), _links(rng)]))
        pages.append(f"<html><head><title>x</title></head><body>{before}{inner}{after}{foot * (rng.random() < 0.9)}</body></html>")
    return pages
