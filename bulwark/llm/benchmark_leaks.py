"""Finding benchmark items in texts in spite of small edits.

An item that occurs with at most e edits and is cut into e + 1 pieces keeps
one piece unchanged.  An automaton finds all pieces of all items in one pass
over a text; around each hit Myers' bit-parallel algorithm measures the
smallest edit distance of the whole item.
"""

from __future__ import annotations

import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 16
BLOCK_CHARS = 8_000_000
# Letters of scripts written without spaces: Thai to Tibetan, Burmese, Khmer, kana and Chinese.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LEAKS = "array<struct<item:string,distance:int>>"


class PlainText(dict):
    """A translation table that fills itself: letters and digits in lower case, all else a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char.lower() if char.isalnum() else " "
        return self[code]


PLAIN = PlainText()


def plain(text: str | None) -> str:
    return " ".join((text or "").translate(PLAIN).split())


def error_budget(item: str) -> int:
    """Edits at which pieces of PIECE_CHARS characters remain: about 6 in 100."""
    return max(0, len(item) // PIECE_CHARS - 1)


def pieces(item: str) -> list[tuple[int, str]]:
    """(offset, piece) of as many equal pieces as the item may have edits, and one more.

    An item that may have no edits is one piece with the spaces around it, so
    it is not found inside words.  Scripts without spaces need none.
    """
    count = error_budget(item) + 1
    if count == 1:
        before, after = ("" if UNSPACED.match(char) else " " for char in (item[0], item[-1]))
        return [(-len(before), before + item + after)]
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(s, item[s:e]) for s, e in zip(cuts, cuts[1:])]


def least_distance(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (Myers 1999)."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    where: dict[str, int] = {}
    for i, char in enumerate(item):
        where[char] = where.get(char, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best = distance
    for char in text:
        equal = where.get(char, 0)
        cross = equal | down
        level = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(cross | rise) & full, rise & cross
    return best


class LeakFinder:
    """Finds a bounded set of items; built anew in each worker."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items = [(name, text) for name, text in ((name, plain(text)) for name, text in items) if text]
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            places: dict[str, list[tuple[int, int]]] = {}
            for i, (_, item) in enumerate(self.items):
                for offset, piece in pieces(item):
                    places.setdefault(piece, []).append((i, offset))
            self._automaton = ahocorasick.Automaton()
            for piece, found in places.items():
                self._automaton.add_word(piece, (len(piece), found))
            if places:
                self._automaton.make_automaton()
        return self._automaton

    def find(self, text: str | None) -> list[tuple[str, int]]:
        """(item, smallest distance met) of every item within its error budget."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        text = f" {plain(text)} "
        for end, (length, places) in self.automaton().iter(text) if len(self.automaton()) else ():
            for i, offset in places:
                start = end - length + 1 - offset
                if found.get(i) == 0 or (i, start) in tried:
                    continue
                tried.add((i, start))
                item = self.items[i][1]
                budget = error_budget(item)
                near = text[max(0, start - budget):start + len(item) + budget]
                distance = 0 if item in near else least_distance(item, near)
                if distance <= budget:
                    found[i] = min(distance, found.get(i, distance))
        return sorted((self.items[i][0], distance) for i, distance in found.items())


def leaks(benchmark: DataFrame, text: Column, item_col: str = "item_id", item_text_col: str = "text") -> Column:
    """A column with the benchmark items that ``text`` holds, each with its edit distance.

    Items are compared by letters and digits in lower case.  Items and texts
    that are null or have neither hold and match nothing; items of less than
    32 characters must occur unchanged and as whole words.  The benchmark is handed to the tasks
    in blocks of BLOCK_CHARS characters at most (or one longer item).
    """
    blocks: list[list[tuple[str, str]]] = [[]]
    room = BLOCK_CHARS
    for row in benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string")).distinct().toLocalIterator():
        if row[1] is None:
            continue
        if len(row[1]) > room and blocks[-1]:
            blocks.append([])
            room = BLOCK_CHARS
        blocks[-1].append((row[0], row[1]))
        room -= len(row[1])

    def finder(items: list[tuple[str, str]]) -> Column:
        known = LeakFinder(items)

        @F.pandas_udf(LEAKS)
        def find(texts: pd.Series) -> pd.Series:
            return texts.map(lambda value: [{"item": i, "distance": d} for i, d in known.find(value)], na_action=None)

        return find(text)

    return reduce(F.concat, map(finder, blocks))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every text and benchmark item in it: ``id_col``, ``item``, ``distance``."""
    return docs.select(id_col, F.explode(leaks(benchmark, F.col(text_col))).alias("leak")).select(
        id_col, "leak.item", "leak.distance")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    return docs.where(F.size(leaks(benchmark, F.col(text_col))) == 0)
