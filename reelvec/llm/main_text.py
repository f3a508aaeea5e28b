"""The main text of web pages, from flat blocks classified by a decision tree.

A page is cut at its block elements. Each block is described by where it lies,
its number of words and the share of them in links, and the same two figures of
the blocks before and after it. A decision tree, trained on the small table
``labelled_blocks.csv``, tells which blocks are main text.
"""

from __future__ import annotations

import csv
import html
import re
from functools import cache, lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")

# Elements whose content is not page text, void elements, and those that stay within a block.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr"}
_REPEATED = {"li", "dt", "dd", "tr", "td", "th", "option"}

# What elements, roles, and names in class and id attributes say about their content.
_OUTSIDE, _NONE, _MAIN = -1, 0, 1
_PLACES = {"outside": _OUTSIDE, "none": _NONE, "main": _MAIN}
_OUTSIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select", "svg", "object"}
_OUTSIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "alert", "dialog",
                  "alertdialog", "menu", "menubar", "toolbar", "status"}
_NAME = (r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|notification|alert|popup|"
         r"modal|overlay|newsletter|subscri\w*|signup|menu|nav|navbar|navigation|breadcrumbs?|sidebar|widgets?|related|"
         r"recommend\w*|share|sharing|social|comments?|replies|respond|discussion|footer|masthead|toolbar|pagination|"
         r"pager|login|search|copyright|disclaimer|skip")
_OUTSIDE_NAME = re.compile(rf"(?:{_NAME})(?:[-_].*)?|(?!has|with|no)[a-z0-9_-]*[-_](?:{_NAME})", re.IGNORECASE)
# Of these names, those that also name sections of an article by what they are about.
_TOPIC = r"discussion|menu|search|social|share|sharing|recommendations?"
_TOPIC_NAME = re.compile(
    rf"(?:{_TOPIC})(?:[-_].*)?|[a-z0-9_-]*[-_](?:{_TOPIC})|comments?[-_](?:on|about|by|from|to)[-_].*|"
    r"related[-_](?:work|research|literature|studies|methods)(?:[-_].*)?", re.IGNORECASE)
_READERS = re.compile(r"comment|repl(?:y|ies)\b|respond", re.IGNORECASE)
_SECTION_WORDS = 12  # unlinked, of a section that is more than a label or a button
_MAIN_ROLE = re.compile(r"""\brole\s*=\s*["']?(article|main)\b""", re.IGNORECASE)
_MAIN_NAME = re.compile(r"(?:(?:article|post|entry|story|main|page)[-_]?)?(?:body|content|text|article)", re.IGNORECASE)


@lru_cache(maxsize=1 << 14)
def _place(tag: str, attributes: str, parent: int, central: bool, section: bool) -> int:
    """Where the content of an element lies, given where the element does.

    Forms and names say nothing about a ``central`` element, one that holds what the page is about.
    The name of a ``section``, one that reads like part of the main text, may be its topic.
    """
    if parent == _OUTSIDE or (tag in _OUTSIDE_TAGS and not (central and tag == "form")):
        return _OUTSIDE
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)}
    names = f"{found.get('class', '')} {found.get('id', '')}".split()
    role = found.get("role", "").lower()
    hidden = "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", ""))
    if tag not in ("html", "body") and (
            hidden or (role in _OUTSIDE_ROLES and not (central and role == "form"))
            or (not central and any(
                _OUTSIDE_NAME.fullmatch(n) and not (section and _TOPIC_NAME.fullmatch(n)) for n in names))):
        return _OUTSIDE
    if tag in ("article", "main") or role in ("article", "main") or any(_MAIN_NAME.fullmatch(n) for n in names):
        return _MAIN
    return _OUTSIDE if tag == "header" and parent != _MAIN else parent


def _places(elements: list[tuple[str, str, int]], words: list[int], linked: list[int]) -> list[int]:
    """Where the content of each element (tag, attributes, parent) lies, given its own unlinked and linked words.

    Central are the longest article and the longest main element, with all around
    them. So is a form with most of the page's words, and on a page without such
    elements any other with most of them, unless it lies in the main text as comments do.

    Sections are elements of the main text with several words, most of them unlinked, that
    hold no articles or comments of their own.
    """
    words, linked, longest = words.copy(), linked.copy(), {}
    threads = [False] * len(elements)
    for n in range(len(elements) - 1, 0, -1):
        tag, attributes, parent = elements[n]
        words[parent] += words[n]
        linked[parent] += linked[n]
        threads[parent] |= threads[n] or tag == "article" or bool(attributes and _READERS.search(attributes))
        role = _MAIN_ROLE.search(attributes) if "=" in attributes else None
        kind = role[1].lower() if role else tag
        if kind in ("article", "main") and words[n] > (words[longest[kind]] if kind in longest else 0):
            longest[kind] = n
    around = set()
    for n in longest.values():
        while n:
            around.add(n)
            n = elements[n][2]
    places = [_NONE]
    for n, (tag, attributes, parent) in enumerate(elements[1:], 1):
        most = 2 * words[n] > words[0] and places[parent] != _MAIN and (tag == "form" or not around)
        section = places[parent] == _MAIN and words[n] >= max(_SECTION_WORDS, 2 * linked[n]) and not threads[n]
        places.append(_place(tag, attributes, places[parent], most or n in around, section))
    return places


def blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Text, place, words and linked words of each block with text, in page order."""
    found: list[tuple[str, int, int, int]] = []
    text: list[str] = []
    linked: list[str] = []
    elements, unlinked, in_links = [("", "", 0)], [0], [0]
    stack: list[tuple[str, int]] = [("", 0)]  # open elements
    at, size, links = 0, len(page), 0

    def add(part: str) -> None:
        if part:
            text.append(part)
            if links:
                linked.append(part)

    def close() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            count = len(html.unescape(" ".join(linked)).split()) if linked else 0
            found.append((" ".join(words), stack[-1][1], len(words), min(count, len(words))))
            unlinked[stack[-1][1]] += max(0, len(words) - count)
            in_links[stack[-1][1]] += count
        text.clear()
        linked.clear()

    while at < size:
        mark = _MARKUP.search(page, at)
        add(page[at:mark.start() if mark else size])
        if not mark:
            break
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag not in _INLINE:
            close()
        if mark[1]:
            if any(name == tag for name, _ in reversed(stack)):
                while stack.pop()[0] != tag:
                    pass
        elif tag in _RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else size
        elif tag not in _VOID:
            if tag not in _INLINE:  # ends an open paragraph, and an open item of its own kind
                while stack[-1][0] == "p" or stack[-1][0] in _INLINE:
                    stack.pop()
                if tag in _REPEATED and stack[-1][0] == tag:
                    stack.pop()
            elements.append((tag, mark[3], stack[-1][1]))
            unlinked.append(0)
            in_links.append(0)
            stack.append((tag, len(elements) - 1))
        links = any(name == "a" for name, _ in stack) if tag == "a" or tag not in _INLINE else links
    close()
    places = _places(elements, unlinked, in_links)
    return [(words, places[element], *counts) for words, element, *counts in found]


def features(places: list[int], words: list[int], linked: list[int]) -> np.ndarray:
    """A row for each block of one page: place, then words and link density of it and its neighbours."""
    own = np.stack([words, np.divide(linked, np.maximum(words, 1))], axis=1).astype(float)
    edge = np.zeros((1, 2))
    return np.hstack([np.reshape(places, (-1, 1)), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


Tree = bool | tuple[int, float, "Tree", "Tree"]


def grow(rows: np.ndarray, main: np.ndarray, depth: int = 6) -> Tree:
    """A decision tree by Gini impurity: (feature, limit, tree up to the limit, tree above it)."""
    best = None
    for feature in range(rows.shape[1]) if depth and 0 < main.sum() < len(main) else ():
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(side.sum() * main[side].mean() * (1 - main[side].mean()) for side in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(limit), low
    if best is None:
        return bool(2 * main.sum() >= len(main))
    _, feature, limit, low = best
    return feature, limit, grow(rows[low], main[low], depth - 1), grow(rows[~low], main[~low], depth - 1)


def decide(tree: Tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


@cache
def trained_tree() -> Tree:
    """The tree of the labelled table."""
    pages: dict[str, list[dict]] = {}
    with resources.files(__package__).joinpath("labelled_blocks.csv").open(encoding="utf-8") as table:
        for row in csv.DictReader(table):
            pages.setdefault(row["page"], []).append(row)
    rows = [features([_PLACES[r["place"]] for r in page], [int(r["words"]) for r in page],
                     [int(r["linked"]) for r in page]) for page in pages.values()]
    return grow(np.vstack(rows), np.array([r["main"] == "1" for page in pages.values() for r in page]))


def extract(page: str | None, tree: Tree) -> str:
    found = blocks(page) if page else []
    if not found:
        return ""
    texts, *numbers = zip(*found)
    return " ".join(t for t, row in zip(texts, features(*map(list, numbers))) if decide(tree, row))


def main_text(page: Column | str) -> Column:
    """The main text of a column of HTML pages, blocks joined by a space; empty if there is none."""
    tree = trained_tree()

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p, tree) for p in pages.to_pylist()], pa.string())

    return texts(F.col(page) if isinstance(page, str) else page)
