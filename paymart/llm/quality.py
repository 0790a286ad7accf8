"""Score documents for quality with a small convolutional network over their bytes.

A text is cut into overlapping chunks that cover all of it.  Filters over runs of bytes give their strongest
response in each chunk; which filters stay silent tells as much as which respond, since repeated or
mechanical text has few different runs.  A second layer judges each chunk, its strongest judgements in the
document are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.frames import fold, labelled_sample

FOLDS, HELD_OUT = 4, 2
#: Labelled documents learned from, for each label, and chunks taken from each.
PER_CLASS, CHUNKS_EACH = 1500, 4
#: From this score on a document counts as good.
GOOD = 0.7

CHUNK, OVERLAP = 768, 64
WIDTH, STRIDE = 8, 2
CODES, FILTERS, JUDGEMENTS = 6, 32, 16
PASSES, BATCH, RATE = 12, 32, 0.004


def chunks(text: str | None) -> np.ndarray:
    """All bytes of a text in rows of ``CHUNK`` that overlap; zeros fill up the last row."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    step = CHUNK - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(step * count + OVERLAP, np.uint8)
    padded[: len(data)] = data
    return sliding_window_view(padded, CHUNK)[::step]


@dataclass
class Network:
    """The weights, by layer."""

    codes: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    judges: np.ndarray
    judge_offsets: np.ndarray
    verdict: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, seed: int = 1) -> Network:
        rng = np.random.RandomState(seed)
        draw = lambda *shape, scale: (rng.randn(*shape) * scale).astype(np.float32)
        zeros = lambda size: np.zeros(size, np.float32)
        return cls(
            draw(256, CODES, scale=1.0),
            draw(WIDTH * CODES, FILTERS, scale=(WIDTH * CODES) ** -0.5),
            zeros(FILTERS),
            draw(FILTERS + 1, JUDGEMENTS, scale=FILTERS**-0.5),
            zeros(JUDGEMENTS),
            draw(JUDGEMENTS, scale=JUDGEMENTS**-0.5),
            zeros(1),
        )

    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each row, and where it is."""
        coded = self.codes[rows].reshape(len(rows), -1)
        runs = sliding_window_view(coded, WIDTH * CODES, axis=1)[:, :: STRIDE * CODES]
        found = runs.reshape(-1, WIDTH * CODES) @ self.filters
        found = found.reshape(len(rows), -1, FILTERS)
        place = found.argmax(1)
        return np.take_along_axis(found, place[:, None], 1)[:, 0] + self.offsets, place

    def judged(self, rows: np.ndarray, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        filled = (rows != 0).mean(1, dtype=np.float32)[:, None]
        inputs = np.concatenate([np.maximum(strongest, 0), filled], 1)
        return inputs, inputs @ self.judges + self.judge_offsets

    def score(self, text: str | None) -> float:
        """The probability that a document is good."""
        rows, best = chunks(text), None
        for start in range(0, len(rows), 64):
            part = rows[start : start + 64]
            judged = self.judged(part, self.strongest(part))[1].max(0)
            best = judged if best is None else np.maximum(best, judged)
        return float(_probability(np.maximum(best, 0) @ self.verdict + self.bias[0]))

    def strongest(self, rows: np.ndarray) -> np.ndarray:
        coded = self.codes[rows].reshape(len(rows), -1)
        runs = sliding_window_view(coded, WIDTH * CODES, axis=1)[:, :: STRIDE * CODES]
        found = runs.reshape(-1, WIDTH * CODES) @ self.filters
        return found.reshape(len(rows), -1, FILTERS).max(1) + self.offsets

    def gradients(self, rows: np.ndarray, owner: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss; ``owner`` is the document of each row, in rising order."""
        strongest, place = self.responses(rows)
        inputs, judged = self.judged(rows, strongest)
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        best = np.maximum.reduceat(judged, starts)
        kept = np.maximum(best, 0)
        error = ((_probability(kept @ self.verdict + self.bias[0]) - labels) * weights).astype(np.float32)
        to_best = error[:, None] * self.verdict * (best > 0)
        document = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        to_judged = np.where(judged == best[document], to_best[document], 0)
        to_filters = (to_judged @ self.judges.T)[:, :FILTERS] * (strongest > 0)
        # Only the run with the strongest response of a filter is changed.
        at = place[:, :, None] * STRIDE + np.arange(WIDTH)
        run = rows[np.arange(len(rows))[:, None, None], at]
        coded = self.codes[run].reshape(len(rows), FILTERS, -1)
        to_codes = np.zeros_like(self.codes)
        back = to_filters[:, :, None] * self.filters.T[None]
        np.add.at(to_codes, run.ravel(), back.reshape(-1, CODES))
        return [
            to_codes,
            np.einsum("rf,rfk->kf", to_filters, coded),
            to_filters.sum(0),
            inputs.T @ to_judged,
            to_judged.sum(0),
            kept.T @ error,
            error.sum(keepdims=True),
        ]


def _probability(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def train(documents: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, seed: int = 1) -> Network:
    """Fit a network to documents given as chunks, with Adam."""
    network, rng = Network.new(seed), np.random.RandomState(seed)
    first, second = ([np.zeros_like(w) for w in network.weights()] for _ in range(2))
    step = 0
    steps = PASSES * -(-len(documents) // BATCH)
    for _ in range(PASSES):
        order = rng.permutation(len(documents))
        for start in range(0, len(order), BATCH):
            taken = order[start : start + BATCH]
            owner = np.repeat(np.arange(len(taken)), [len(documents[i]) for i in taken])
            rows = np.concatenate([documents[i] for i in taken])
            step += 1
            rate = RATE * (1 - step / (steps + 1))
            grads = network.gradients(rows, owner, labels[taken], weights[taken] / BATCH)
            for w, m, v, g in zip(network.weights(), first, second, grads, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def excerpts(documents: list[np.ndarray], seed: int = 1) -> list[np.ndarray]:
    """A piece of 16 to 400 bytes from the middle of each document, which begins with a word."""
    rng, out = np.random.RandomState(seed), []
    for rows in documents:
        row = rows[len(rows) // 2]
        breaks = np.flatnonzero((row[:-1] == 32) | (row[:-1] == 10))
        start = breaks[rng.randint(len(breaks))] + 1 if len(breaks) else 0
        piece = row[start : start + int(np.exp(rng.uniform(np.log(16), np.log(400))))]
        out.append(np.pad(piece, (0, CHUNK - len(piece)))[None])
    return out


def fit(docs: DataFrame, labels: DataFrame, *, per_class: int = PER_CLASS) -> Network | float:
    """Learn from at most ``per_class`` labelled documents of either kind outside the held-out fold.

    At most ``CHUNKS_EACH`` chunks of each, spread over the text, come to the machine that starts the job.  If
    only one kind is known, that label is returned as the score of all.
    """

    @F.pandas_udf("array<binary>")
    def some_chunks(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            rows = chunks(text)
            taken = np.unique(np.linspace(0, len(rows) - 1, CHUNKS_EACH).round().astype(int))
            out.append([rows[i].tobytes() for i in taken])
        return pd.Series(out)

    sample = labelled_sample(docs, labels, "quality", folds=FOLDS, held_out=HELD_OUT, per_class=per_class)
    found = sample.select("doc_id", "label", "weight", some_chunks("text").alias("chunks")).orderBy("doc_id").collect()
    if len({row["label"] for row in found}) < 2:
        return float(found[0]["label"]) if found else 0.0
    documents = [np.stack([np.frombuffer(chunk, np.uint8) for chunk in row["chunks"]]) for row in found]
    known = np.array([row["label"] for row in found], np.float32)
    # Rows count for all documents they stand for, so that the score is a probability in the corpus.
    weights = np.array([row["weight"] for row in found], np.float32)
    # Short documents are rare; pieces of longer ones stand in for them.
    documents += excerpts(documents)
    return train(documents, np.tile(known, 2), np.tile(weights / weights.mean(), 2))


def score(text: Column, network: Network | float) -> Column:
    """The probability that each whole text is good; null counts as empty."""
    if isinstance(network, float):
        return F.lit(network)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([network.score(one) for one in texts], dtype=float)

    return judge(text)


def held_out(doc_id: str = "doc_id") -> Column:
    return fold(doc_id, FOLDS) == HELD_OUT


def only_good(docs: DataFrame, labels: DataFrame, threshold: float = GOOD) -> DataFrame:
    """The documents that score ``threshold`` or more, with their own columns.

    Telling good from poor takes labelled documents of both kinds; without them all documents stay.
    """
    network = fit(docs, labels)
    return docs if isinstance(network, float) else docs.where(score(docs["text"], network) >= threshold)
