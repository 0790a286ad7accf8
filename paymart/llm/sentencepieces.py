"""Encode and decode texts with SentencePiece models on the ``tokenizers`` library.

The model file is a protobuf; the few fields needed are read from its wire format.  From them the
tokenizer is rebuilt: the normaliser with its table of replaced characters, the marker for spaces, the
unigram scores or the merges that BPE scores imply, and the bytes that stand for unknown characters.
Before a tokenizer is used it must give the same ids as ``sentencepiece`` on probe texts.
"""

from __future__ import annotations

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARK = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2
#: Kinds of pieces besides ordinary text.
UNKNOWN, CONTROL, UNUSED, BYTE = 2, 3, 5, 6
#: Texts that a task encodes together.
AT_ONCE = 128
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: Words cut further where Latin letters meet other characters, for models without pieces across such places.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_RUNS = re.compile(f"{MARK}*[{_LATIN}]+|{MARK}*[^{_LATIN}{MARK}]+|{MARK}+")
_ACROSS = re.compile(f"[{_LATIN}][^{_LATIN}]|[^{_LATIN}{MARK}][{_LATIN}]")
#: Texts whose ids must agree with the original library before a model is used.
PROBES = (
    "",
    " ",
    "Plain words, numbers 12345 and CAPITALS.",
    "  leading, double  and trailing spaces  ",
    "line\nbreaks\ttabs\r\n",
    "Grüße, élève, niño, 北京, हिन्दी, שלום",
    "emoji 👩‍👩‍👧 ́ combining,   odd   spaces",
    "<s> control </s> <unk> <0x41> text",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!! ---------- ........",
)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of one protobuf message as (number, value)."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            value: int | bytes = varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            value = data[at : at + size]
            at += size
        yield key >> 3, value


def _message(data: bytes, defaults: dict[int, int | bytes]) -> dict[int, int | bytes]:
    return defaults | dict(_fields(data))


@dataclass
class Model:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]  # text, score, kind
    trainer: dict[int, int | bytes]
    rules: dict[int, int | bytes]


def parse(model: bytes) -> Model:
    """Read the fields that encoding and decoding need."""
    top = defaultdict(list)
    for number, value in _fields(model):
        top[number].append(value)
    pieces = [_message(piece, {1: b"", 2: b"\0\0\0\0", 3: 1}) for piece in top[1]]
    return Model(
        [(piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]) for piece in pieces],
        _message(top[2][0] if top[2] else b"", {3: UNIGRAM, 35: 0, 44: " \u2047 ".encode()}),
        _message(top[3][0] if top[3] else b"", {2: b"", 3: 1, 4: 1, 5: 1}),
    )


def build_tokenizer(model: Model) -> Tokenizer:
    """The tokenizer that a SentencePiece model describes."""
    trainer, rules = model.trainer, model.rules
    vocabulary = [(text, score) for text, score, _ in model.pieces]
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)

    if trainer[3] == UNIGRAM:
        # Pieces that no text may match get a space, which normalised texts do not hold.  The library would find the names
        # of bytes inside texts, so unknown characters stay unknown here and ``Pieces`` spells them.
        hidden = {UNKNOWN, CONTROL, UNUSED, BYTE}
        core = models.Unigram(
            [(f" {text}", 0.0) if kind in hidden else (text, score) for text, score, kind in model.pieces], unk_id=unknown
        )
    elif trainer[3] == BPE:
        core = models.BPE(
            {text: i for i, (text, _) in enumerate(vocabulary)},
            _merges([(text, score) for text, score, kind in model.pieces if kind == 1]),
            unk_token=vocabulary[unknown][0],
            fuse_unk=True,
            byte_fallback=bool(trainer[35]),
        )
    else:
        raise ValueError("only unigram and BPE models are supported")

    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules[2])] if rules[2] else []
    if rules[4]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if rules[3] else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if trainer[35] and not any(MARK in text.lstrip(MARK) for text, _ in vocabulary):
        # No piece goes on after a word's end, so words can be encoded one by one and remembered.  Without bytes for
        # unknown characters, a run of these is one piece and may go on.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if rules[3] else [])
    )
    return tokenizer


def _merges(pieces: list[tuple[str, float]]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into another piece, best score of the joined piece first."""
    known = {text: score for text, score in pieces}
    pairs = []
    for text, score in pieces:
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            if left in known and right in known:
                pairs.append((-score, -known[left], -known[right], left, right))
    return [pair[3:] for pair in sorted(pairs)]


class Pieces:
    """A rebuilt tokenizer that remembers the words it has encoded.

    Texts are normalised and cut into words; the tokenizer encodes, in one multithreaded batch, those
    it has not met before.  Where pieces may span words, whole texts are encoded instead.
    """

    #: Words remembered before the memory is emptied; about 110 MB.
    MOST_WORDS = 150_000

    def __init__(self, model: bytes) -> None:
        described = parse(model)
        self.tokenizer = build_tokenizer(described)
        self.by_word = self.tokenizer.pre_tokenizer is not None
        steps = self.tokenizer.normalizer
        self.plain = len(steps) == 2  # the mark before the text, and marks for spaces
        self.words = Tokenizer(self.tokenizer.model)
        self.known: dict[str, bytes] = {}
        pieces = (text for text, _, _ in described.pieces if not re.fullmatch("<.*>", text))
        self.cut = _WORDS if any(map(_ACROSS.search, pieces)) else _RUNS
        self.bytes = [
            bytes([int(text[3:5], 16)]) if kind == BYTE
            else described.trainer[44] if kind == UNKNOWN
            else b"" if kind == CONTROL
            else text.replace(MARK, " ").encode()
            for text, _, kind in described.pieces
        ]
        self.unknown = next(i for i, (_, _, kind) in enumerate(described.pieces) if kind == UNKNOWN)
        spelled = described.trainer[35] and described.trainer[3] == UNIGRAM
        self.byte_ids = {self.bytes[i]: i for i, (_, _, kind) in enumerate(described.pieces) if spelled and kind == BYTE}
        self.marked = self.tokenizer.encode("a", add_special_tokens=False).tokens[0].startswith(MARK)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [self._ids(e) for e in self._batch(self.tokenizer, texts)]
        cut = [self.cut.findall(self._normal(text)) for text in texts]
        if len(self.known) > self.MOST_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        for word, encoding in zip(new, self._batch(self.words, new), strict=True):
            self.known[word] = self._ids(encoding).tobytes()
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), np.int32) for words in cut]

    def _batch(self, tokenizer: Tokenizer, texts: list[str]) -> list[Encoding]:
        # The fast way returns no texts of tokens, which are needed to spell unknown characters.
        encode = tokenizer.encode_batch if self.byte_ids else tokenizer.encode_batch_fast
        return encode(texts, add_special_tokens=False)

    def _ids(self, encoding: Encoding) -> np.ndarray:
        """The ids of an encoding, with unknown characters as bytes if a unigram model has these."""
        ids = encoding.ids
        if self.byte_ids and self.unknown in ids:
            spell = lambda token: [self.byte_ids[bytes([byte])] for byte in token.encode()]
            found = zip(ids, encoding.tokens, strict=True)
            ids = list(chain.from_iterable(spell(token) if i == self.unknown else [i] for i, token in found))
        return np.array(ids, np.int32)

    def _normal(self, text: str) -> str:
        if not self.plain:
            return self.tokenizer.normalizer.normalize_str(text)
        return MARK + text.replace(" ", MARK) if text else ""

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some pieces; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ") if self.marked else text


@lru_cache(maxsize=2)
def checked_pieces(model: bytes) -> Pieces:
    """The rebuilt tokenizer, after its ids and texts have been compared with the original library's."""
    pieces = Pieces(model)
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, ids in zip(PROBES, pieces.encode(list(PROBES)), strict=True):
        if ids.tolist() != original.encode(text) or pieces.decode(ids) != original.decode(ids.tolist()):
            raise ValueError(f"the rebuilt tokenizer differs from the original on {text!r}")
    return pieces


def read_model(docs: DataFrame, path: str) -> bytes:
    """The model file, from any store that Spark reads or from the machine that starts the job."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(docs.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


def encoded(text: Column, model: bytes) -> Column:
    """A struct of the piece ids of each text and whether they decode to it (``restored``).

    The ids of an empty text are empty; for null both are null.  Texts are encoded in threads where the
    executor allows them (``RAYON_NUM_THREADS``), and returned a few at a time so that a task never holds the ids
    of a whole batch.
    """

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        pieces = checked_pieces(model)
        for texts in batches:
            for start in range(0, len(texts), AT_ONCE):
                part = texts.iloc[start : start + AT_ONCE].tolist()
                ids = iter(pieces.encode([one for one in part if one is not None]))
                rows = [(None, None) if one is None else (found := next(ids), pieces.decode(found.tolist()) == one) for one in part]
                yield pd.DataFrame({"ids": pd.Series([row[0] for row in rows], dtype=object), "restored": [row[1] for row in rows]})
        pieces.known.clear()  # the process goes on with other jobs

    return encode(text)


def tokenised(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``ids``, ``n_tokens`` and whether decoding returns the text.

    ``restored`` is false where the model itself changes a text, such as one that holds the
    marker for spaces; it is null for a null text.
    """
    tokens = docs.select("doc_id", encoded(F.col("text"), read_model(docs, model_path)).alias("t"))
    count = F.when(F.col("t.ids").isNotNull(), F.size("t.ids"))
    return tokens.select("doc_id", "t.ids", count.alias("n_tokens"), "t.restored")
