r"""Cut texts where byte-level BPE never merges, so repeated pieces are encoded once.

The split pattern of byte-level BPE starts a new pre-token at a single space between two
other characters. Pieces cut there encode alone as they do inside the text, and most texts
repeat most of their pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import regex

#: Pieces whose codes a task keeps; beyond that it starts afresh, which bounds its memory.
KEPT_PIECES = 500_000

_UNEVEN = re.compile(r" \s|\s ")
_CUT = regex.compile(r"(?<=[^\p{White_Space}])(?= [^\p{White_Space}])")


def pieces(text: str) -> list[str]:
    """Parts of a text whose codes, put together, are the text's; all but the first start with a space."""
    if _UNEVEN.search(text):
        return [p for p in _CUT.split(text) if p]
    first, *rest = text.split(" ")
    return ([first] if first else []) + [" " + r for r in rest]


class PieceCodes:
    """Codes of pieces as bytes, asking ``encode`` only for those not met before."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], kept: int = KEPT_PIECES):
        self.encode, self.kept, self.codes = encode, kept, {}

    def of(self, texts: list[str]) -> list[bytes]:
        """The codes of every text."""
        cut = [pieces(t) for t in texts]
        if len(self.codes) > self.kept:
            self.codes = {}
        new = list(set().union(*cut).difference(self.codes)) if cut else []
        self.codes.update(zip(new, self.encode(new)))
        get = self.codes.__getitem__
        return [b"".join(map(get, c)) for c in cut]
