"""Tell the language of documents with string kernels.

Two texts are alike by the share of n-grams of three to five bytes that both hold (blended spectrum
kernel on presence).  Every language brings its own commonest n-grams, so one with few labelled documents keeps
what sets it apart.  The kernel between a document and some landmark texts, whitened (Nyström), gives its coordinates;
kernel ridge regression learns one value for each language.  All of this is linear in the presence of n-grams, so a
batch of documents is scored by the product of two matrices: which n-grams each holds, and the values of these.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.frames import fold

FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
#: Documents learned from for each language and altogether.
PER_LANGUAGE, MOST_DOCUMENTS = 300, 3000
LANDMARKS = 400
GRAMS = (3, 4, 5)
#: N-grams known of each language.
MOST_GRAMS = 20_000
RIDGE = 1e-2

_BITS = 20
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def grams(text: str) -> np.ndarray:
    """Hashes of all n-grams of a text, in lower case with everything but letters as spaces."""
    data = _FOLDED[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    out, run = [], data
    for size in range(2, GRAMS[-1] + 1):
        run = run[:-1] * np.uint32(0x01000193) + data[size - 1 :]
        if size in GRAMS:
            out.append(((run ^ np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS))
    return np.concatenate(out)


def packed(text: str) -> bytes:
    """Which n-gram hashes a text holds, as compressed bits; their size is bounded for any text."""
    there = np.zeros(1 << _BITS, bool)
    there[grams(text)] = True
    return zlib.compress(np.packbits(there).tobytes(), 1)


def unpacked(bits: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))


@dataclass
class LanguageModel:
    languages: list[str]
    place: np.ndarray  # row of each n-gram hash in values, or -1
    values: np.ndarray  # n-grams by languages

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its value from 0 to 1."""
        there = np.zeros((len(texts), len(self.values) + 1), bool)
        for row, text in zip(there, texts, strict=True):
            row[self.place[grams(text)]] = True  # -1 is the spare last one
        there = there[:, :-1]
        found = np.zeros((len(texts), len(self.languages)), np.float32)
        for start in range(0, len(self.values), 8192):
            found += there[:, start : start + 8192].astype(np.float32) @ self.values[start : start + 8192]
        found /= np.sqrt(np.maximum(there.sum(1), 1))[:, None]
        best = found.argmax(1)
        return best, np.clip(found[np.arange(len(texts)), best], 0, 1)


def known_grams(held: list[bytes], languages: list[str]) -> np.ndarray:
    """The hashes of the ``MOST_GRAMS`` n-grams of each language that most of its texts hold."""
    known = np.zeros(1 << _BITS, bool)
    for name in set(languages):
        counts = np.zeros(1 << _BITS, np.int32)
        for bits, language in zip(held, languages, strict=True):
            if language == name:
                counts += unpacked(bits)
        common = np.argsort(-counts, kind="stable")[:MOST_GRAMS]
        known[common[counts[common] > 0]] = True
    return np.flatnonzero(known)


def train(held: list[bytes], languages: list[str]) -> LanguageModel:
    """Fit the kernel machine to packed texts in a fixed order; the first of each language are landmarks."""
    known = known_grams(held, languages)
    place = np.full(1 << _BITS, -1, np.int32)
    place[known] = np.arange(len(known))
    there = np.stack([np.packbits(unpacked(bits)[known]) for bits in held])

    def parts(rows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, there.shape[1], 1024):
            yield np.unpackbits(rows[:, start : start + 1024], axis=1).astype(np.float32)

    names = sorted(set(languages))
    rank = pd.Series(languages).groupby(languages).cumcount().to_numpy()
    marks = np.argsort(rank, kind="stable")[:LANDMARKS]
    length = np.sqrt(np.maximum(sum(part.sum(1) for part in parts(there)), 1))
    kernel = sum(part @ part[marks].T for part in parts(there)).astype(np.float64) / np.outer(length, length[marks])
    size, axes = np.linalg.eigh(kernel[marks])
    useful = size > 1e-6 * size.max()
    whiten = axes[:, useful] / np.sqrt(size[useful])
    coordinates = kernel @ whiten
    wanted = np.array([[name == language for name in names] for language in languages], float)
    inner = coordinates.T @ coordinates + RIDGE * np.eye(coordinates.shape[1])
    of_marks = whiten @ np.linalg.solve(inner, coordinates.T @ wanted) / length[marks, None]
    values = np.concatenate([part.T @ of_marks.astype(np.float32) for part in parts(there[marks])])
    return LanguageModel(names, place, values[: len(known)])


def fit(docs: DataFrame) -> LanguageModel | None:
    """Learn from documents whose ``lang`` is known, outside the held-out fold.

    At most ``PER_LANGUAGE`` for each language and ``MOST_DOCUMENTS`` altogether, chosen by a hash of their id.
    Their whole texts are read in tasks; only the n-grams they hold come to the machine that starts the job.  Without
    any, there is no model.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (fold("doc_id", FOLDS) != HELD_OUT))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PER_LANGUAGE)
    ids = ids.orderBy("rank", "lang").limit(MOST_DOCUMENTS).select("doc_id", "lang").distinct()
    texts = known.join(F.broadcast(ids), ["doc_id", "lang"]).groupBy("doc_id", "lang")
    texts = texts.agg(F.min("text").alias("text"))

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(packed)

    rows = texts.select("doc_id", "lang", pack("text").alias("held")).orderBy(F.xxhash64("doc_id"), "lang").collect()
    return train([bytes(row["held"]) for row in rows], [row["lang"] for row in rows]) if rows else None


def predicted(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    Null texts, texts without a letter, and all texts if there is no model, are ``und`` with score 0.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if text is not None and any(map(str.isalpha, text))]
        for start in range(0, len(known), 64):
            part = known[start : start + 64]
            best, value = model.predict([texts.iat[i] for i in part])
            names[part], scores[part] = np.array(model.languages, object)[best], value
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def held_out(doc_id: str = "doc_id") -> Column:
    return fold(doc_id, FOLDS) == HELD_OUT
