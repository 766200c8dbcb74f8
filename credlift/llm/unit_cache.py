"""Whole texts encoded through a bounded cache of their space-separated units."""

from __future__ import annotations

import re
from collections.abc import Callable

# A space after a character that is not white space always starts a new token: byte-level
# split patterns attach it to what follows.  Cutting there never changes the encoding.
_CUT = re.compile(r"(?<!\s) ")
_RUN = re.compile(r"\s ")
# Closing marks after a letter or digit are tokens of their own, so "word," needs no entry beside "word".
_CLOSED = re.compile(r"(.*[A-Za-z0-9])([.,;:!?)\"]{1,2})", re.DOTALL)
_MARKS = frozenset('.,;:!?)"')

# Units a worker remembers before it starts afresh, and the longest unit worth keeping.
CACHE_UNITS = 300_000
CACHE_UNIT_CHARS = 48


def split_units(text: str) -> list[str]:
    """The parts of ``text`` between the spaces where tokens cannot join; all but the first lack theirs."""
    return _CUT.split(text) if _RUN.search(text) or text[:1] == " " else text.split(" ")


class UnitCache:
    """Encode texts unit by unit with ``encode_units``, which maps strings to the bytes of their ids."""

    def __init__(self, encode_units: Callable[[list[str]], list[bytes]], limit: int = CACHE_UNITS):
        self.encode_units = encode_units
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _learn(self, units: set[str]) -> dict[str, bytes]:
        known, marks = self.known, self.marks
        closed = {unit: found.groups() for unit in units if unit[-1:] in _MARKS and (found := _CLOSED.fullmatch(unit))}
        plain = {closed[unit][0] if unit in closed else unit for unit in units}
        new = [unit for unit in plain if unit not in known]
        made = dict(zip(new, self.encode_units([" " + unit for unit in new]))) if new else {}
        for unit, (word, mark) in closed.items():
            if mark not in marks:
                marks[mark] = self.encode_units([mark])[0]
            made[unit] = (made[word] if word in made else known[word]) + marks[mark]
        known.update(made)
        return made

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, as the bytes ``encode_units`` gives for each unit."""
        first, *rest = split_units(text)
        known = self.known
        new, made = set(rest).difference(known), {}
        if new:
            if len(known) + len(new) > self.limit:
                known.clear()
                new = set(rest)
            made = self._learn(new)
        ids = b"".join([self.encode_units([first])[0], *map(known.__getitem__, rest)])
        for unit in made:
            if len(unit) > CACHE_UNIT_CHARS:
                del known[unit]
        return ids
