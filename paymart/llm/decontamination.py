"""Find benchmark questions and answers inside documents.

Texts are lower-cased (A-Z) and cut into words of ASCII letters, digits and non-ASCII characters.
Every distinct benchmark word becomes two characters of a private alphabet, so a window of
consecutive words is a short string and one Aho-Corasick automaton holds all windows of all items.
Each document is written in the same alphabet and scanned once; the position of a match is the
position of a word, which leads back to the offsets in the original text.

An automaton holds a limited number of words, so that it fits into every task.  A larger benchmark is searched in several
passes over the documents, each with the next part of the items; the places hit are merged.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.frames import stored

WINDOW = 13
#: Share of a document's words inside benchmark windows from which it counts as contaminated.
LEAST_SHARE = 0.05
#: Benchmark words in one automaton, which is sent to every executor.
MOST_WORDS = 200_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b < 48 or 58 <= b <= 96 or 123 <= b <= 127 else b for b in range(256)
)
#: Different characters at the first place of a word; those at the second follow them.  An automaton compares the
#: branches of a node one by one, so words with a single character each would make its root slow.
_BRANCHES = 512
#: Stands for every word that no benchmark item holds.
_OTHER = "\x00\x00"

#: ``runs`` holds the first word of each passage hit and the word after its last, one pair after the other.
HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: int, end: int>>, runs: array<int>>"


def words(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode().translate(_FOLDED).split()


def word_offsets(text: str) -> list[tuple[int, int]]:
    """Start and end of each word, in characters of the original text."""
    raw = text.encode()
    folded = raw.translate(bytes(b if b != 32 else 0 for b in _FOLDED))
    # characters that begin before each byte: continuation bytes begin none
    begun = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [(int(begun[m.start()]), int(begun[m.end()])) for m in _WORD.finditer(folded)]


class Matcher:
    """One automaton over the windows of some benchmark items, given as an id and words.

    An item of fewer than ``window`` words is one window; an item without words has none.  Windows of an item
    without an id are found, but name no item.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW) -> None:
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item_id, found in items:
            line = "".join(map(self._letters, found))
            for start in range(max(1, len(found) - window + 1) if found else 0):
                owners[line[2 * start : 2 * (start + window)]].update([] if item_id is None else [item_id])
        self.automaton = ahocorasick.Automaton()
        for pattern, ids in owners.items():
            self.automaton.add_word(pattern, (len(pattern) // 2, tuple(sorted(ids))))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def _letters(self, word: bytes) -> str:
        if word not in self.letters:
            second, first = divmod(len(self.letters), _BRANCHES)
            self.letters[word] = chr(1 + first) + chr(1 + _BRANCHES + second)
        return self.letters[word]

    def scan(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The runs of words inside windows, and the ids of the items found."""
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        if self.empty or not found:
            return runs, items
        get = self.letters.get
        line = "".join([get(word, _OTHER) for word in found])
        for last, (length, ids) in self.automaton.iter(line):
            items.update(ids)
            end = (last + 1) // 2
            start = end - length
            # Ends come in rising order; a longer window found late may swallow earlier runs.
            while runs and start <= runs[-1][1]:
                start = min(start, runs.pop()[0])
            runs.append((start, end))
        return runs, items


def matchers(items: Iterable[tuple[str | None, str]], window: int, most_words: int) -> Iterator[Matcher]:
    """Automata that together hold every window of all items, each of about ``most_words`` words; at least one.

    A longer item is cut into parts that overlap by one word less than a window.
    """
    part: list[tuple[str | None, list[bytes]]] = []
    size = 0
    for item_id, text in items:
        found = words(text)
        for start in range(0, max(1, len(found) - window + 1), most_words):
            piece = found[start : start + most_words + window - 1]
            if size and size + len(piece) > most_words:
                yield Matcher(part, window)
                part, size = [], 0
            part.append((item_id, piece))
            size += len(piece)
    yield Matcher(part, window)


def merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as runs in order that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def with_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_words: int = MOST_WORDS) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, and what its text shares with the benchmark as the struct ``hits``.

    ``hits`` holds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (sorted ids of the items
    found), ``spans`` (offsets in the original text) and ``runs`` (the same in words).  A null or empty text has no words;
    items without a text or words are never found; items that repeat count once.  Passages of items without an id count
    as hits, but are not in ``items``.  The documents are read once for every ``most_words`` words of the benchmark.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset="text")
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(HITS).alias("hits"))
    before = None
    for matcher in matchers(items.toLocalIterator(), window, most_words):
        if before is not None:
            rows = stored(rows, "benchmark-hits")
            before.unpersist()
        before = docs.sparkSession.sparkContext.broadcast(matcher)
        rows = rows.select("doc", _hits(before)("doc.text", "hits.runs", "hits.items").alias("hits"))
    return rows


def _hits(matcher: Broadcast[Matcher]) -> Callable[..., Column]:
    """A function of a text and of the runs and items found in it before; these may be null."""

    def row(text: str | None, runs: np.ndarray | None, items: np.ndarray | None) -> tuple:
        found = words(text) if text else []
        new, ids = matcher.value.scan(found)
        if runs is not None and len(runs):
            new = merged([*new, *map(tuple, np.reshape(runs, (-1, 2)).tolist())])
            ids = ids.union(items)
        at = word_offsets(text) if new else []
        spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in new]
        return len(found), sum(b - a for a, b in new), sorted(ids), spans, [place for run in new for place in run]

    @F.pandas_udf(HITS)
    def hits(texts: pd.Series, runs: pd.Series, items: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(row, texts, runs, items), columns=["n_words", "n_hit", "items", "spans", "runs"])

    return hits


def contaminated(hits: Column, least_share: float = LEAST_SHARE) -> Column:
    """Whether the words hit are at least ``least_share`` of the document."""
    share = Fraction(str(least_share))
    return (hits["n_hit"] > 0) & (hits["n_hit"] * share.denominator >= hits["n_words"] * share.numerator)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``items``, ``spans`` and ``contaminated``."""
    found = with_hits(docs.select("doc_id", "text"), benchmark)
    kept = [f"hits.{name}" for name in ("n_words", "n_hit", "items", "spans")]
    return found.select("doc.doc_id", *kept, contaminated(F.col("hits")).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return with_hits(docs, benchmark).where(~contaminated(F.col("hits"))).select("doc.*")
