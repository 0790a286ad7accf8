"""Score documents for toxicity with boosted trees over a few dense features.

The features are densities of offensive words, their closeness to a second person, capitals, exclamation
and question marks, and disguised spellings.  The offensive words are learned from labelled documents, so every
language of the corpus gets its own: a word, or the first letters of related words, counts by the
log ratio of its frequencies in toxic and other documents.  Isotonic regression turns the trees' margin into a
probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.frames import fold, labelled_sample, stored
from paymart.llm.near_duplicates import signature

#: Documents of a crc32 fold that is never learned from.
FOLDS, HELD_OUT = 3, 1
#: Labelled documents learned from, for each label.
PER_CLASS = 5000
#: From this score on a document counts as toxic.
TOXIC = 0.7

OWN_PART = 0.01
PARTS = 5
STEMS = (4, 5, 6)
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 1.5
#: Documents added to every count, so that a term seen in a few documents by chance weighs little.
PRIOR = 2
MOST_TERMS = 50_000
#: Texts whose terms a task holds at once, and words that it remembers.
COUNTED_AT_ONCE, REMEMBERED = 200, 100_000
NEAR = 5
MARKS = "!?.,;:\"'()[]{}<>|/\\~`^+=-_&%#*$@"
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein tu te toi vous ton tú ti usted vosotros".split())
#: Digits and signs written for letters.
DISGUISES = str.maketrans("013457@$", "oieastas", "!?.,;:\"'()[]{}<>|/\\~`^+=-_&%#*")


def letters(token: str) -> tuple[str, bool]:
    """The plain letters of a lower-case token, and whether they were disguised."""
    core = token.strip(MARKS)
    if core.isalpha():
        return core, False
    plain = core.translate(DISGUISES)
    if not plain.isalpha() or not any(map(str.isalpha, core)):
        return "", False
    return plain, True


def terms(word: str) -> Iterator[str]:
    """The word itself and the stems it begins with, which end in ``*``."""
    if word:
        yield word
        for size in STEMS:
            if len(word) > size:
                yield word[:size] + "*"


@dataclass
class Lexicon:
    """Weights of offensive terms."""

    weights: dict[str, float]
    known: dict[str, tuple[float, bool]] = field(default_factory=dict, repr=False)

    def look_up(self, token: str) -> tuple[float, bool]:
        found = self.known.get(token)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            word, disguised = letters(token)
            get = self.weights.get
            found = self.known[token] = (max((get(term, 0.0) for term in terms(word)), default=0.0), disguised)
        return found


FEATURES = (
    "share of offensive words",
    "their mean weight over all words",
    "largest weight",
    "number of offensive words",
    "number of different offensive words",
    "share of them near a second person",
    "share of them in disguise",
    "share of capitals",
    "share of exclamation and question marks",
    "share of disguised words",
    "number of words",
)


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all zero if it has no words."""
    tokens = text.lower().split() if text else []
    if not tokens:
        return [0.0] * len(FEATURES)
    hits = kinds = hidden = disguised = 0
    weight = largest = 0.0
    offensive = set()
    for token, count in Counter(tokens).items():
        value, masked = lexicon.look_up(token)
        if masked:
            disguised += count
        if value:
            hits += count
            kinds += 1
            weight += value * count
            largest = max(largest, value)
            hidden += count * masked
            offensive.add(token)
    near = 0
    if offensive:
        people = [i for i, token in enumerate(tokens) if token.strip(MARKS) in SECOND_PERSON]
        at = 0
        for i, token in enumerate(tokens):
            if token in offensive:
                while at < len(people) and people[at] < i - NEAR:
                    at += 1
                near += at < len(people) and people[at] <= i + NEAR
    total, size = len(tokens), len(text)
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    shouts = text.count("!") + text.count("?")
    return [
        hits / total,
        weight / total,
        largest,
        math.log1p(hits),
        math.log1p(kinds),
        near / hits if hits else 0.0,
        hidden / hits if hits else 0.0,
        capitals / size,
        shouts / size,
        disguised / total,
        math.log1p(total),
    ]


def _count_terms(sample: DataFrame) -> DataFrame:
    """In how many toxic and other documents of each part a term occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_AT_ONCE):
                some, counts = batch.iloc[start : start + COUNTED_AT_ONCE], Counter()
                for text, label, part in zip(some["text"], some["label"], some["part"], strict=True):
                    words = {letters(token)[0] for token in set(text.lower().split())}
                    counts.update((term, part, label) for term in {term for word in words for term in terms(word)})
                rows = [(term, part, label, n) for (term, part, label), n in counts.items()]
                yield pd.DataFrame(rows, columns=["term", "part", "label", "n"])

    return sample.select("text", "label", "part").mapInPandas(count, "term string, part int, label int, n bigint")


def learn_lexicons(sample: DataFrame) -> list[Lexicon]:
    """One lexicon without the documents of each part, and last one from all parts.

    A lexicon of at most ``MOST_TERMS`` terms, whatever the size of the corpus.
    """
    sizes = {(row["part"], row["label"]): row["count"] for row in sample.groupBy("part", "label").count().collect()}
    of = lambda label, part=None: F.coalesce(
        F.sum(F.when((F.col("label") == label) & (F.lit(True) if part is None else F.col("part") == part), F.col("n"))),
        F.lit(0),
    )
    columns = [of(label, part).alias(f"n{label}_{part}") for label in (0, 1) for part in range(PARTS)]
    counts = _count_terms(sample).groupBy("term").agg(of(0).alias("clean"), of(1).alias("toxic"), *columns)
    total = [max(1, sum(n for (_, label), n in sizes.items() if label == value)) for value in (0, 1)]
    ratio = (F.col("toxic") + PRIOR) / (total[1] + PRIOR) / ((F.col("clean") + PRIOR) / (total[0] + PRIOR))
    rows = (
        counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.log(ratio) >= LEAST_WEIGHT))
        .orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term")
        .limit(MOST_TERMS)
        .collect()
    )
    lexicons = []
    for part in [*range(PARTS), None]:
        left = [total[v] - (sizes.get((part, v), 0) if part is not None else 0) for v in (0, 1)]
        weights = {}
        for row in rows:
            clean, toxic = row["clean"], row["toxic"]
            if part is not None:
                clean, toxic = clean - row[f"n0_{part}"], toxic - row[f"n1_{part}"]
            if toxic >= LEAST_DOCUMENTS:
                weight = math.log((toxic + PRIOR) / (left[1] + PRIOR) / ((clean + PRIOR) / (left[0] + PRIOR)))
                if weight >= LEAST_WEIGHT:
                    weights[row["term"]] = weight
        lexicons.append(Lexicon(weights))
    return lexicons


@dataclass
class ToxicityModel:
    """What ``fit`` has learned; without trees every document gets the score ``base``."""

    base: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def scored(self, docs: DataFrame) -> DataFrame:
        """``row`` (all columns of a document) and its ``score`` from 0 to 1."""
        row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(self.base).alias("score"))
        lexicon = self.lexicon

        @F.pandas_udf("array<double>")
        def measure(texts: pd.Series) -> pd.Series:
            return pd.Series([features(text, lexicon) for text in texts])

        measured = docs.select(row, array_to_vector(measure("text")).alias("features"))
        found = self.calibration.transform(_margins(self.trees, measured))
        # The calibration has steps; a little of the trees' own probability keeps the order inside a step.
        own = 1 / (1 + F.exp(-2 * F.col("margin")))
        return found.select("row", ((1 - OWN_PART) * F.col("prediction") + OWN_PART * own).alias("score"))


def _margins(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    found = trees.transform(measured).withColumn("margin", vector_to_array("rawPrediction")[1])
    return found.drop("rawPrediction", "probability", "prediction")


def fit(docs: DataFrame, labels: DataFrame, *, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled documents of either kind outside the held-out fold.

    Of near copies one is used.  The features of a document come from a lexicon learned without its part, and the
    calibration from a part that the trees have not seen.
    """
    sample = labelled_sample(docs, labels, "toxic", folds=FOLDS, held_out=HELD_OUT, per_class=per_class)
    copy = F.get(signature(F.col("text"), 5)["sketch"], F.lit(0))
    sample = sample.groupBy(copy.alias("copy")).agg(F.min_by(F.struct("text", "label", "weight"), "doc_id").alias("s"))
    sample = sample.select("copy", "s.*", F.pmod(F.xxhash64("copy"), F.lit(PARTS)).cast("int").alias("part"))
    # Texts without words go only now: a filter on the signature before would compute it twice, in two Python processes a task.
    sample = stored(sample, "toxicity-sample").where("copy IS NOT NULL").drop("copy")
    kinds = {row["label"]: row["w"] for row in sample.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    if len(kinds) < 2:
        return ToxicityModel(base=float(1 in kinds))
    lexicons = learn_lexicons(sample)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([features(text, lexicons[part]) for text, part in zip(texts, parts, strict=True)])

    measured = sample.select(
        F.col("label").cast("double").alias("label"), "weight", "part", measure("text", "part").alias("values")
    )
    measured = stored(measured, "toxicity-features").coalesce(1)  # a bounded sample of a few numbers a row
    measured = measured.select("label", "weight", "part", array_to_vector("values").alias("features")).cache()
    learned, aside = measured.where("part > 0"), measured.where("part = 0")
    if learned.select("label").distinct().count() < 2 or aside.isEmpty():
        learned = aside = measured
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, weightCol="weight", seed=1).fit(learned)
    calibration = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(_margins(trees, aside))
    measured.unpersist()
    return ToxicityModel(kinds[1] / sum(kinds.values()), lexicons[-1], trees, calibration)


def held_out(doc_id: str = "doc_id") -> Column:
    return fold(doc_id, FOLDS) == HELD_OUT


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    return fit(docs, labels).scored(docs).where(F.col("score") < threshold).select("row.*")
