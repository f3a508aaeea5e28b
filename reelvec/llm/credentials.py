"""Secrets in text, with weak parts reported only beside their counterparts.

Three kinds stand for themselves: ``assign`` (a secret assigned to a telling
name), ``access`` (an access key id) and ``hex`` (a long hexadecimal run). Other
parts of a credential look like ordinary text when alone:

* ``secret``: an unlabelled run of mixed letters and digits, or a short password;
* ``identifier``: an account name or client id;
* ``endpoint``: the address or host that a credential opens.

Such a candidate counts only if complementary parts lie in its scope, which is
its paragraph, and there at most ``reach`` code points away: a secret needs an
identifier, an identifier a secret, an endpoint both. One string can't play two
parts, so spans that overlap don't count as complementary. The join of a text's
candidates with its parts is a search in sorted positions, so a text with many
parts costs little more than its length.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
SPANS = "array<struct<kind:string,start:int,end:int>>"

# Kinds that stand alone: pattern, the group whose length counts, least length.
_STRONG = {
    "assign": (re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = tuple(re.compile(x) for x in ("[0-9]", "[a-z]", "[A-Z]"))
# Weak parts that stand behind a label; a text without ":" and "=" has none.
_LABELLED = {
    "secret": re.compile(
        r"""\b(?:passphrase|password|passwd|pwd|pass)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}""",
        re.ASCII | re.IGNORECASE),
    "identifier": re.compile(
        r"""\b(?:user_?name|user_?id|user|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Z0-9@._+-]{3,}""",
        re.ASCII | re.IGNORECASE),
    "endpoint": re.compile(
        r"""\b(?:[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+"""
        r"""|(?:host_?name|host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Z0-9.-]{3,}(?::[0-9]{2,5})?)""",
        re.ASCII | re.IGNORECASE),
}
# Which kinds can play each part, and which parts a weak kind needs beside it.
_PLAYS = {"secret": ("assign", "hex", "secret"), "identifier": ("access", "identifier")}
_NEEDS = {"secret": ("identifier",), "identifier": ("secret",), "endpoint": ("identifier", "secret")}
_PARAGRAPH = re.compile(r"\n[^\S\n]*\n")


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that need no counterpart: leftmost and apart from each other in each kind."""
    found = []
    for kind, (pattern, group, least) in _STRONG.items():
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return found


def weak_spans(text: str) -> list[tuple[str, int, int]]:
    """Candidates that look like ordinary text when nothing stands beside them."""
    found = [("secret", *m.span()) for m in _RUN.finditer(text) if all(x.search(m[0]) for x in _MIXED)]
    if ":" in text or "=" in text:
        found += [(kind, *m.span()) for kind, pattern in _LABELLED.items() for m in pattern.finditer(text)]
    return found


def linked_spans(text: str, strong: list[tuple[str, int, int]], reach: int) -> list[tuple[str, int, int]]:
    """Weak candidates with every complementary part in their scope."""
    taken = sorted(span[1:] for span in strong)
    begins = np.array([s for s, _ in taken], np.int64)
    reached = np.maximum.accumulate(np.array([0, *(e for _, e in taken)], np.int64))
    weak = [x for x in weak_spans(text) if reached[np.searchsorted(begins, x[2])] <= x[1]]  # not within a strong one
    if not weak:
        return []
    breaks = np.array([m.start() for m in _PARAGRAPH.finditer(text)], np.int64)
    edges = np.concatenate([[0], breaks, [len(text)]])
    places = {part: np.array(sorted(x[1:] for x in strong + weak if x[0] in kinds), np.int64).reshape(-1, 2)
              for part, kinds in _PLAYS.items()}

    def beside(start: int, end: int, part: str) -> np.ndarray:
        """Spans in the scope that could play the part and don't overlap the candidate."""
        paragraph = np.searchsorted(breaks, start, "right")
        low, high = max(start - reach, edges[paragraph]), min(end + reach, edges[paragraph + 1])
        near = places[part][slice(*np.searchsorted(places[part][:, 0], [low, high]))]
        return near[(near[:, 1] <= start) | (near[:, 0] >= end)]

    def complete(parts: list[np.ndarray]) -> bool:
        """Whether there is a span for each part, and no string has to play two of them."""
        if not all(map(len, parts)):
            return False
        return len(parts) == 1 or any(a[:, 1].min() <= b[:, 0].max() for a, b in (parts, parts[::-1]))

    return [(k, s, e) for k, s, e in weak if complete([beside(s, e, part) for part in _NEEDS[k]])]


def credential_spans(text: Column | str, reach: int = 300) -> Column:
    """All spans of a text column by start, then kind in the order of ``KINDS``.

    Positions are code points, ends exclusive. A null or empty text has none.
    """
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            strong = strong_spans(text) if text else []
            found = strong + linked_spans(text, strong, reach) if text else []
            found.sort(key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
            rows.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
        return pa.array(rows, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans(F.col(text) if isinstance(text, str) else text)
