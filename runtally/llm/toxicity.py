"""Toxicity by a classifier chain: each category's linear model also sees the ones before it.

Texts are sets of words, word beginnings and repeated punctuation marks. On a bounded
sample of labelled documents, the features that tell most about any category are
chosen, and one logistic regression is trained per category, in order. A later model
gets the earlier categories' probabilities as features; in training these come from
models that did not see the document, so it learns how far to trust them.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.llm.shared import read_table, stored

CATEGORIES = ("quality", "toxic")
SAMPLE, FEATURES, FOLDS = 10_000, 2_000, 3
"""Most labelled documents to train on, features to keep, and parts for out-of-fold predictions."""
LEAST_DOCS = 5
THRESHOLD = 0.2
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def features(text: str | None) -> set[str]:
    """A text's distinct words, their first 4 and 5 characters (marked), and punctuation that comes doubled."""
    text = text or ""
    words = set(text.encode("utf-8", "replace").translate(_TO_WORDS).decode("utf-8", "replace").split())
    return (words | {w[:4] + "*" for w in words} | {w[:5] + "*" for w in words}
            | {mark * 2 for mark in string.punctuation if mark * 2 in text})


Model = tuple[float, np.ndarray, np.ndarray]
"""Intercept, feature weights, and weights of the earlier categories' probabilities."""


def _chance(model: Model, found: list[int], earlier: list[float]) -> float:
    intercept, weights, trust = model
    z = intercept + weights[found].sum() + float(np.dot(trust, earlier))
    return float(1 / (1 + np.exp(-np.clip(z, -700, 700))))


@dataclass
class Chain:
    """Feature places, and one model per category, in order."""

    places: dict[str, int]
    models: list[Model] = field(default_factory=list)

    def probabilities(self, text: str | None) -> list[float]:
        found = [self.places[f] for f in self.places.keys() & features(text)]
        out: list[float] = []
        for model in self.models:
            out.append(_chance(model, found, out))
        return out


def _sample(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], most: int) -> DataFrame:
    """Up to ``most`` labelled documents, chosen by a hash of the id, in equal folds."""
    known = (labels.groupBy("doc_id").agg(*[F.max(c).cast("double").alias(c) for c in categories])
             .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    folded = known.withColumn("fold", F.row_number().over(Window.orderBy("doc_id")) % FOLDS)  # bounded by ``most``
    return stored(docs.select("doc_id", "text").join(F.broadcast(folded), "doc_id"), "labelled")


def _choose_features(sample: DataFrame, categories: tuple[str, ...], most: int) -> list[str]:
    """The features with the strongest chi-square statistic for any category."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [Counter() for _ in range(len(categories) + 1)]
        for frame in frames:
            for text, *marks in frame[["text", *categories]].itertuples(index=False):
                own = features(text)
                for counter, mark in zip(seen, (1, *marks)):
                    if mark:
                        counter.update(own)
        yield pd.DataFrame([(f, *(c[f] for c in seen)) for f in seen[0]], columns=["feature", "n", *categories])

    totals = sample.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counted = sample.mapInPandas(count, f"feature string, n double, {', '.join(f'{c} double' for c in categories)}")
    summed = counted.groupBy("feature").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in categories])

    def strength(category: str):
        share = (totals[category] or 0) / totals["n"]
        spread = F.col("n") * (1 - F.col("n") / (totals["n"] + 1)) * max(share * (1 - share), 1e-9)
        return F.pow(F.col(category) - F.col("n") * share, 2) / spread

    best = F.greatest(*[strength(c) for c in categories], F.lit(0.0))
    return [r.feature for r in summed.where(F.col("n") >= LEAST_DOCS).orderBy(best.desc(), "feature").limit(most)
            .select("feature").collect()]


def _fitted(logistic: LogisticRegression, rows: DataFrame, words: int) -> Model:
    """The numbers of a fitted model; the model object itself holds the session and can't go to tasks."""
    model = logistic.fit(rows)
    weights = model.coefficients.toArray()
    return float(np.clip(model.intercept, -700, 700)), weights[:words], weights[words:]


def _held_out(parts: list[Model], places: dict[str, int]):
    """A function of fold, found features and earlier probabilities: the chance by the fold's own model."""
    @F.pandas_udf("double")
    def chance(folds: pd.Series, found: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([_chance(parts[f], [places[w] for w in words], list(out))
                          for f, words, out in zip(folds, found, earlier)], dtype=float)

    return chance


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, sample: int = SAMPLE,
                most_features: int = FEATURES) -> Chain:
    """A chain for the 0/1 columns ``categories`` of ``labels``, in that order.

    Without labelled documents enough for every fold, or features, each probability is 0.
    """
    known = _sample(docs, labels, categories, sample)
    rows = known.count()
    chosen = _choose_features(known, categories, most_features) if rows >= 2 * FOLDS else []
    if not chosen:
        return Chain({}, [(-700.0, np.zeros(0), np.zeros(k)) for k in range(len(categories))])
    chain = Chain({f: i for i, f in enumerate(chosen)})
    wanted = frozenset(chosen)

    @F.pandas_udf("array<string>")
    def pick(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(wanted & features(t)))

    vectors = CountVectorizerModel.from_vocabulary(chosen, "found", "words", minTF=0.0)
    data = stored(known.select("doc_id", "fold", *categories, pick("text").alias("found")), "features")
    data = vectors.transform(data).repartition(FOLDS).persist()
    probabilities: list[str] = []
    for k, category in enumerate(categories):
        inputs = VectorAssembler(inputCols=["words", *probabilities], outputCol="inputs")
        logistic = LogisticRegression(featuresCol="inputs", labelCol=category, regParam=0.001, maxIter=15,
                                      standardization=False, probabilityCol="probability")
        ready = inputs.transform(data)
        chain.models.append(_fitted(logistic, ready, len(chosen)))
        if k + 1 < len(categories):
            parts = [_fitted(logistic, ready.where(F.col("fold") != f), len(chosen)) for f in range(FOLDS)]
            name = f"p_{category}"
            together = data.withColumn(name, _held_out(parts, chain.places)(
                "fold", "found", F.array(*probabilities).cast("array<double>")))
            before, data = data, together.persist()
            data.count()
            before.unpersist()
            probabilities.append(name)
    data.unpersist()
    return chain


def with_toxicity(docs: DataFrame, chain: Chain, categories: tuple[str, ...] = CATEGORIES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``p_<category>`` for each category and ``is_toxic``: the last one's reaches the threshold.

    A null text is scored as an empty one. Columns of ``docs`` with these names are replaced, all others stay.
    """
    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(chain.probabilities)

    chances = F.col("chances")
    added = {**{f"p_{c}": chances[k] for k, c in enumerate(categories)},
             "is_toxic": chances[len(categories) - 1] >= threshold}
    scored = docs.select(F.struct("*").alias("row"), score(F.coalesce("text", F.lit(""))).alias("chances"))
    return scored.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in added],
                         *[value.alias(name) for name, value in added.items()])


def toxicity_report(spark: SparkSession, source: str) -> DataFrame:
    """Every document's category probabilities and whether it is toxic."""
    docs = read_table(spark, source, "documents")
    chain = train_chain(docs, read_table(spark, source, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), chain).drop("text")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a chain trained on ``labels`` finds toxic."""
    scored = with_toxicity(docs.select(F.struct("*").alias("row"), "text"), train_chain(docs, labels))
    return scored.where(~F.col("is_toxic")).select("row.*")
