"""The flat text blocks of a web page, each with what is known of its place.

Markup is cut at block-level tags. A block knows its words, the share of them
inside links, and whether it lies in an article, in page furniture (menus,
footers, adverts, comments and the like) or in neither. Names that only hint at
furniture, as in ``with-sidebar``, are told apart from those that say it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

#: Comments, tags and declarations; attribute values in quotes may hold ``>``.
_MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?][^>]*+(?:>|\Z)""",
    re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style title template noscript textarea select svg iframe object canvas audio video math".split())
#: Hidden elements whose content is not markup: only their own closing tag ends them.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)[^>]*+(?:>|\Z)", re.I) for tag in ("script", "style", "title", "textarea", "iframe")}
#: Elements that hold page furniture, and those that hold the article.
FURNITURE = frozenset("nav header footer aside menu dialog button".split())
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of class, id and role attributes for page furniture. A name of these and ``PART_NAMES`` marks it, others hint at it.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " header masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted recommended related"
    " replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that say which part of the furniture it is, as in ``ad-slot`` or ``site-footer``.
PART_NAMES = frozenset(
    "area bar block body bottom box container entry form global group inner item items left link links list panel right"
    " section signup site slot text thread top unit wrap wrapper".split())
#: Other elements that start and end a block.
BLOCKS = frozenset(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 head hr html li"
    " ol option p pre section summary table tbody td tfoot th thead tr ul".split()) | FURNITURE | ARTICLE
#: Elements that pages often leave open: they hold a place only if marked as furniture, until the next of their kind.
LOOSE = frozenset("p li dt dd tr td th option hr thead tbody tfoot body html head".split())
_WHOLE_PAGE = frozenset("body html head".split())


class Place(NamedTuple):
    """Where a block lies: ``kind`` is 1 in an article, -1 in page furniture, else 0.

    ``form`` is the number of the form around it, negative for an article in the form.
    """

    kind: int = 0
    hint: int = 0
    form: int = 0


def _place(tag: str, rest: str, outer: Place, forms: int) -> Place:
    names = [set(filter(None, re.split(r"[^a-z0-9]+", name))) for m in _NAMES.finditer(rest)
             for name in "".join(filter(None, m.groups())).lower().split()]
    hint = int(any(name & FURNITURE_NAMES for name in names))
    form = outer.form or (forms if tag == "form" else 0)
    if tag == "main" or (tag == "article" and not hint):
        return Place(1, int(outer.hint or outer.kind < 0), -abs(form))
    marked = tag not in HEADINGS and any(name & FURNITURE_NAMES and name <= FURNITURE_NAMES | PART_NAMES for name in names)
    if outer.kind < 0 or marked or (tag in FURNITURE and not (tag == "header" and outer.kind > 0)):
        return Place(-1, 0, form)
    return Place(1, outer.hint | hint, -abs(form)) if tag == "article" else Place(outer.kind, outer.hint | hint, form)


def _end_loose(stack: list[tuple[str, Place]], tag: str) -> None:
    """End the innermost open element of this kind, if nothing but elements of ``LOOSE`` was opened since."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k][0] == tag:
            del stack[k:]
        if k >= len(stack) or stack[k][0] not in LOOSE:
            return


def blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link density, place, hint) of each block.

    Place is 1 in an article, -1 in page furniture, else 0; hint is 1 where a
    name around the block hints at furniture. A form is furniture unless it
    holds most of the page's words, as one around the whole page does.
    """
    found = list(_placed(page))
    in_form = Counter()
    for _, words, _, place in found:
        in_form[abs(place.form)] += words
    small = {form for form, words in in_form.items() if form and 2 * words < in_form.total()}
    return [(text, words, links, -1 if place.form in small else place.kind, place.hint) for text, words, links, place in found]


def _placed(page: str) -> Iterator[tuple[str, int, float, Place]]:
    stack: list[tuple[str, Place]] = [("", Place())]
    forms = 0
    parts: list[str] = []
    linked: list[str] = []
    in_link = False
    hidden = None

    def flush() -> Iterator[tuple[str, int, float, Place]]:
        words = html.unescape("".join(parts)).split()
        if words:
            n_linked = len(html.unescape(" ".join(linked)).split())
            yield " ".join(words), len(words), min(1.0, n_linked / len(words)), stack[-1][1]
        parts.clear()
        linked.clear()

    at = 0
    while m := _MARKUP.search(page, at):
        if hidden is None and m.start() > at:
            parts.append(page[at:m.start()])
            if in_link:
                linked.append(parts[-1])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in RAW and not m["close"] and not m["rest"].endswith("/>"):
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif hidden is not None:
            if m["close"] and tag == hidden:
                hidden = None
        elif tag in HIDDEN:
            if not m["close"] and not m["rest"].endswith("/>"):
                hidden = tag
        elif tag == "a":
            in_link = not m["close"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            yield from flush()
            if tag in LOOSE:
                _end_loose(stack, tag)
            if not m["close"]:
                _end_loose(stack, "p")  # a paragraph ends where any other block begins
            if tag in LOOSE:
                if not m["close"] and tag not in _WHOLE_PAGE and (own := _place(tag, m["rest"], stack[-1][1], forms)).kind < 0:
                    stack.append((tag, own))
            else:
                if not m["close"]:
                    forms += tag == "form"
                    stack.append((tag, _place(tag, m["rest"], stack[-1][1], forms)))
                elif any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
    if hidden is None:
        parts.append(page[at:])
    yield from flush()
