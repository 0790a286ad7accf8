"""Align the tokens of two tokenizers and count which of them go together in the corpus.

Both tokenizers cut the same bytes, so every token covers a range of bytes.  Tokens whose ranges overlap are linked;
where both have a boundary, the tokens before and after belong to different groups.

Neither tokenizer has tokens across the start of a word, so words are encoded and aligned once per chunk of
documents, however often they occur, and a document is put together from its words.

How many documents hold a pair of linked tokens is counted outside memory:

1. Every chunk of documents sorts its pairs by the first tokenizer's token and deals them by that token into parts.
   What a part gets is a compressed run: the pairs, and for each the documents that hold it.
2. For every part, a heap merges the runs' numbers of documents, a bounded number of runs at a time, until one run is
   left.  All pairs of a token of the first tokenizer follow each other in it, which gives their highest count.
3. The counts meet the runs of the chunks again, a bounded number at a time, and the sums of each document go back to
   its chunk.

A pair that most documents hold is one entry in each run, so no task gets more of it than of others.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer, pre_tokenizers

from paymart.llm.frames import stored
from paymart.llm.sentencepieces import MARK, Pieces, checked_pieces, read_model

#: Parts that the first tokenizer's tokens are dealt into; a power of two.
PARTS = 32
#: Documents of a chunk, and text from which a chunk is full.
CHUNK_DOCUMENTS, CHUNK_CHARACTERS = 5000, 8_000_000
#: Runs that a task reads at once.
RUNS = 64
#: Words that are encoded together.
AT_ONCE = 20_000
#: Words that are encoded as one text.
JOINED = 50

# A word starts at a space or line break behind something else than white space.
_OTHER_WHITE = r"\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE = rf" \n{_OTHER_WHITE}"
_WORDS = re.compile(rf"[ \n][{_WHITE}]*[^{_WHITE}]*(?:[{_OTHER_WHITE}][{_WHITE}]*[^{_WHITE}]*)*")
_ACROSS = re.compile(rf"[^{_WHITE}{MARK}][ \n{MARK}]")

ENCODED = (
    "chunk bigint, place int, doc_id {id}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, part int, run binary, held binary"
)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed run."""
    whole = b"".join(np.ascontiguousarray(column, "<i8").tobytes() for column in columns)
    # Bytes of equal weight lie together, which compresses sorted numbers well.
    turned = np.frombuffer(whole, np.uint8).reshape(-1, 8).T
    return zstandard.compress(turned.tobytes(), 3)


def _unpacked(run: bytes, columns: int) -> np.ndarray:
    turned = np.frombuffer(zstandard.decompress(run), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(turned.T).view("<i8").reshape(columns, -1)


def _byte_level(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each token of a byte-level tokenizer stands for."""
    # The printable bytes stand for themselves, the others for the characters from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    value = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    texts = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [bytes(value[c] for c in text) if set(text) <= value.keys() else text.encode() for text in texts]


class Aligner:
    """Encodes words with a byte-level tokenizer and a SentencePiece model, and aligns them."""

    def __init__(self, byte_level: str, pieces: Pieces) -> None:
        if not pieces.plain:
            raise ValueError("the SentencePiece model changes texts before it encodes them")
        self.first, self.second = Tokenizer.from_str(byte_level), pieces.words
        self.first.encode_special_tokens = True
        self.first_bytes, self.second_bytes = _byte_level(self.first), pieces.bytes
        if max(len(self.first_bytes), len(self.second_bytes)) > 1 << 31:
            raise ValueError("token ids must fit into 31 bits")
        self.first_sizes, self.second_sizes = (np.array([len(one) for one in table]) for table in (self.first_bytes, self.second_bytes))
        # Each id as it stands in the text of a group: before another token of its side, before the other side, at the end.
        self.names = [f"{i}{mark}" for i in range(max(len(self.first_bytes), len(self.second_bytes))) for mark in ",|;"]
        texts = (pieces.tokenizer.id_to_token(i) for i in range(len(self.second_bytes)))
        self.by_word = isinstance(self.first.pre_tokenizer, pre_tokenizers.ByteLevel) and not any(map(_ACROSS.search, texts))

    def words(self, text: str) -> list[str]:
        """The words of a text, with the white space before each; texts are cut only where both tokenizers cut them."""
        return _WORDS.findall(text) if self.by_word else [text]

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """For each word the numbers of tokens, groups and links, or -1 if a tokenizer changes it.

        Also returns the links of all words in order, and the groups of each word as text.
        """
        raw = [word.encode() for word in words]
        whole, ends = b"".join(raw), np.cumsum([len(word) for word in raw])
        texts = self._joined(words) if self.by_word else words
        sides = [self._tokens(side, texts) for side in (0, 1)]
        tables = (self.first_bytes, self.second_bytes)
        changed = np.array([MARK in word for word in words], bool)
        if not changed.any() and all(b"".join([table[i] for i in own.tolist()]) == whole for own, table in zip(sides, tables, strict=True)):
            counts = [
                np.diff(np.searchsorted(np.cumsum(sizes[own]), ends, "right"), prepend=0)
                for own, sizes in zip(sides, (self.first_sizes, self.second_sizes), strict=True)
            ]
        else:
            # Words that a tokenizer changes are found one by one.
            single = [self._encode(side, words) for side in (0, 1)]
            for own, table in zip(single, tables, strict=True):
                changed |= [b"".join([table[i] for i in ids]) != word for ids, word in zip(own, raw, strict=True)]
            single = [[[] if bad else ids for ids, bad in zip(own, changed.tolist(), strict=True)] for own in single]
            sides = [np.fromiter(chain.from_iterable(own), np.int64) for own in single]
            counts = [np.array([len(ids) for ids in own], np.int64) for own in single]
        numbers, links, groups = _overlaps(sides, counts, self.first_sizes, self.second_sizes, self.names)
        numbers[changed] = -1
        return numbers, links, groups

    def _joined(self, words: list[str]) -> list[str]:
        """The words as a few longer texts, which :meth:`words` would cut into the same words."""
        texts, start = [], 0
        for end, word in enumerate(words, 1):
            if end - start == JOINED or end == len(words) or word[-1].isspace():
                texts.append("".join(words[start:end]))
                start = end
        return texts

    def _encode(self, side: int, texts: list[str]) -> list[list[int]]:
        if side:
            return [e.ids for e in self.second.encode_batch_fast([t.replace(" ", MARK) for t in texts], add_special_tokens=False)]
        return [encoding.ids for encoding in self.first.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokens(self, side: int, texts: list[str]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(self._encode(side, texts)), np.int64)


def _overlaps(
    tokens: list[np.ndarray], counts: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray, names: list[str]
) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Links and groups of words that two tokenizers have cut into so many tokens each, of given sizes.

    All words are laid end to end.  Between two neighbouring boundaries of either side lies exactly one link.
    """
    ends = [np.cumsum(sizes[own]) for sizes, own in zip((sizes_a, sizes_b), tokens, strict=True)]
    every = np.sort(np.concatenate(ends), kind="stable")
    repeated = np.diff(every, prepend=-1) == 0
    common, every = every[repeated], every[~repeated]
    links = tokens[0][np.searchsorted(ends[0], every)] << 32 | tokens[1][np.searchsorted(ends[1], every)]
    word_ends = np.concatenate(([0], ends[0]))[np.cumsum(counts[0])]
    numbers = np.stack([*counts, *(np.diff(np.searchsorted(at, word_ends, "right"), prepend=0) for at in (common, every))], 1)

    # The tokens in the order of the text: group by group, in each those of a before those of b.
    group = np.concatenate([np.searchsorted(common, own) * 2 + side for side, own in enumerate(ends)])
    order = np.argsort(group, kind="stable")
    group, ids = group[order], np.concatenate(tokens)[order]
    marks = np.where(np.diff(group, append=-1) == 0, 0, np.where(group % 2 == 0, 1, 2))
    parts = [names[i] for i in (ids * 3 + marks).tolist()]
    cuts = np.cumsum(counts[0] + counts[1]).tolist()
    return numbers, links, ["".join(parts[start:end]) for start, end in zip([0, *cuts], cuts, strict=False)]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, model: bytes) -> Aligner:
    return Aligner(byte_level, checked_pieces(model))


def aligned_chunk(aligner: Aligner, texts: list[str | None]) -> tuple[list[tuple], np.ndarray]:
    """The numbers and the digest of every text of a chunk, and its records ``pair, place of the text, links``.

    The records are sorted and each pair and text come once.
    """
    known: defaultdict[str, int] = defaultdict(count().__next__)
    cut = [[known[word] for word in aligner.words(f" {text}")] if text else [] for text in texts]
    words = list(known)
    parts = [aligner.align(words[at : at + AT_ONCE]) for at in range(0, len(words), AT_ONCE)]
    if not parts:
        return [(0, 0, 0, 0, "")] * len(texts), np.zeros((3, 0), np.int64)
    numbers = np.concatenate([part[0] for part in parts])
    links = np.concatenate([part[1] for part in parts])
    sizes = np.maximum(numbers[:, 3], 0)
    starts = np.cumsum(sizes) - sizes
    groups = [text for part in parts for text in part[2]]
    rows, records = [], []
    for place, own in enumerate(cut):
        own_numbers = numbers[own] if own else numbers[:0]
        if not own or own_numbers.min() < 0:
            rows.append((0, 0, 0, 0, ""))
            continue
        digest = hashlib.sha256("".join([groups[word] for word in own])[:-1].encode()).hexdigest()
        rows.append((*own_numbers.sum(0).tolist(), digest))
        distinct, times = np.unique(np.array(own), return_counts=True)
        size = sizes[distinct]
        at = np.repeat(starts[distinct] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        pairs, where = np.unique(links[at], return_inverse=True)
        total = np.bincount(where, np.repeat(times, size)).astype(np.int64)
        records.append(np.stack([pairs, np.full(len(pairs), place), total]))
    if not records:
        return rows, np.zeros((3, 0), np.int64)
    whole = np.concatenate(records, axis=1)
    return rows, whole[:, np.argsort(whole[0], kind="stable")]


def _chunks(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[tuple[list, list[str | None]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py()
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "")
            if len(ids) == documents or size >= CHUNK_CHARACTERS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def encoded(docs: DataFrame, byte_level: str, model: bytes, chunk_documents: int = CHUNK_DOCUMENTS) -> DataFrame:
    """A row for every document, and for every chunk and part a row with its run and the documents per pair."""
    id_type = docs.schema["doc_id"].dataType
    names = [field.split()[0] for field in ENCODED.split(", ")]
    kinds = [pa.int64(), pa.int32(), to_arrow_type(id_type), *[pa.int64()] * 4, pa.string(), pa.int32(), pa.binary(), pa.binary()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        aligner = _aligner(byte_level, model)
        first = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(_chunks(batches, chunk_documents)):
            rows, records = aligned_chunk(aligner, texts)
            out = [
                (first + number, place, doc_id, *row, None, None, None)
                for place, (doc_id, row) in enumerate(zip(ids, rows, strict=True))
            ]
            part = (records[0] >> 32) % PARTS
            for i in np.unique(part):
                run = records[:, part == i]
                pairs, held = np.unique(run[0], return_counts=True)
                out.append((first + number, *[None] * 7, int(i), _packed(*run), _packed(pairs, held)))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED.format(id=id_type.simpleString()))


def merged(runs: list[bytes]) -> np.ndarray:
    """Sorted pairs, the documents that hold each, and whether it is the commonest of its first token."""
    sets = [_unpacked(run, 2) for run in runs]

    def tokens(number: int) -> Iterator[tuple[int, int, int, int]]:
        first = sets[number][0] >> 32
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        ends = [*starts[1:].tolist(), len(first)]
        return zip(first[starts].tolist(), [number] * len(starts), starts.tolist(), ends, strict=True)

    out = []
    for _, blocks in groupby(heapq.merge(*map(tokens, range(len(sets)))), key=lambda block: block[0]):
        own = np.concatenate([sets[number][:, start:end] for _, number, start, end in blocks], axis=1)
        order = np.argsort(own[0], kind="stable")
        pairs, starts = np.unique(own[0, order], return_index=True)
        held = np.add.reduceat(own[1, order], starts)
        out.append(np.stack([pairs, held, held == held.max()]))
    return np.concatenate(out, axis=1)


def pair_counts(runs: DataFrame, chunks: int, at_once: int = RUNS) -> DataFrame:
    """One merged run for every part: ``part, counts``, from ``part, chunk, held`` of so many chunks."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = merged(list(rows["held"]))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "chunk": rows["group"].iloc[:1], "held": [_packed(*found[:2])]})

    def finish(held: pd.Series) -> pd.Series:
        return held.map(lambda run: _packed(*merged([run])))

    while True:
        chunks = -(-chunks // at_once)
        group = F.pmod(F.xxhash64("chunk"), F.lit(chunks)).cast("bigint").alias("group")
        runs = runs.select("part", group, "held").groupBy("part", "group").applyInPandas(merge, "part int, chunk bigint, held binary")
        runs = stored(runs, "pair-counts")
        if chunks == 1:
            return runs.select("part", F.pandas_udf(finish, "binary")("held").alias("counts"))


def _contributions(key: tuple, runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """For the documents of each run, the sum of their pairs' counts and the links that are the commonest."""
    if runs.empty:
        return pd.DataFrame({"chunk": [], "sums": []})
    pairs, held, best = _unpacked(counts["counts"].iloc[0], 3)
    out = []
    for run in runs["run"]:
        own, place, links = _unpacked(run, 3)
        at = np.searchsorted(pairs, own)
        sums = np.zeros((2, place.max() + 1), np.int64)
        np.add.at(sums[0], place, held[at] * links)
        np.add.at(sums[1], place, best[at] * links)
        out.append(_packed(*sums))
    return pd.DataFrame({"chunk": runs["chunk"], "sums": out})


def token_alignment(
    docs: DataFrame, byte_level_path: str, model_path: str, *, chunk_documents: int = CHUNK_DOCUMENTS, runs_at_once: int = RUNS
) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    A text with a space before it is encoded with the byte-level tokenizer (a) and the SentencePiece model (b), without
    special tokens.  ``n_best`` counts the links whose pair is held by the most documents of all pairs of its token of
    a; ``count_sum`` adds up, over all links, the documents that hold the pair.  ``groups_sha256`` digests the
    ids of each group, as in ``a1,a2|b1;a3|b2``.  Null and empty texts, and texts that a tokenizer changes, have no tokens: their
    numbers are 0 and the digest is empty.  Rows that repeat an id are documents of their own.
    """
    byte_level = read_model(docs, byte_level_path).decode()
    rows = stored(encoded(docs, byte_level, read_model(docs, model_path), chunk_documents), "token-runs")
    documents = rows.where("place IS NOT NULL").drop("part", "run", "held")
    runs = rows.where("part IS NOT NULL")
    chunks = documents.select("chunk").distinct().count()
    # The counts of a part go once to every so many chunks.
    shares = -(-chunks // runs_at_once) or 1
    share = F.pmod(F.xxhash64("chunk"), F.lit(shares)).alias("share")
    counts = pair_counts(runs.select("part", "chunk", "held"), chunks or 1, runs_at_once)
    counts = counts.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))))
    sums = (
        runs.select("part", share, "chunk", "run")
        .groupBy("part", "share")
        .cogroup(counts.groupBy("part", "share"))
        .applyInPandas(_contributions, "chunk bigint, sums binary")
    )

    def complete(own: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((2, int(own["place"].max()) + 1), np.int64)
        for part in parts["sums"]:
            found = _unpacked(part, 2)
            total[:, : found.shape[1]] += found
        own = own.assign(count_sum=total[0, own["place"]], n_best=total[1, own["place"]])
        return own[["place", "chunk", "n_best", "count_sum"]]

    scores = documents.select("chunk", "place").groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInPandas(
        complete, "place int, chunk bigint, n_best bigint, count_sum bigint"
    )
    return documents.join(scores, ["chunk", "place"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
