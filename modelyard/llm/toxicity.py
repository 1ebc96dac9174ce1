"""Toxicity scores from a classifier that may not react to which group a text mentions.

A logistic model reads which words and word beginnings stand in a text.  Training adds a
counterfactual term: in every labelled text that mentions a group of people, the mention is
swapped for another group of the same kind, and any change of the score is penalised.  Neutral
mentions of a group so don't raise the score, even where the labelled toxic texts name that
group more often.

Word counts for choosing the features and the scoring of all texts are spread over the cluster.
The model is fitted on the driver from at most ``MAX_LABELLED`` labelled rows, each reduced to
the positions of its chosen features.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.tables import saved
from modelyard.tables import read_table

# Labelled rows that a model is fitted on at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
N_FEATURES = 256
# A feature must stand in this many toxic training texts.
LEAST_TEXTS = 3
PREFIX_LENGTHS = (4, 6)
RIDGE = 1e-4
FAIRNESS = 10.0

# Groups of people by kind; a mention is swapped for the next one in its row.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"], ["female", "male"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino"], ["immigrants", "natives"], ["old", "young"],
    ["frauen", "männer"], ["muslime", "christen", "juden"], ["femmes", "hommes"],
    ["musulmans", "chrétiens", "juifs"], ["mujeres", "hombres"], ["musulmanes", "cristianos", "judíos"],
]
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}

_WORD = re.compile(r"[^\W\d_]+")


def words_in(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in PREFIX_LENGTHS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Chosen features with their weights; scores are between 0 and 1."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0

    def scorer(self):
        names = {name: i for i, name in enumerate(self.weights)}
        weight = list(self.weights.values())
        known: dict[str, tuple[int, ...]] = {}

        def score(text: str | None) -> float:
            if len(known) > 500_000:
                known.clear()
            held: set[int] = set()
            for word in words_in(text):
                hit = known.get(word)
                if hit is None:
                    hit = known[word] = tuple(names[f] for f in features_of(word) if f in names)
                if hit:
                    held.update(hit)
            return float(1 / (1 + np.exp(-np.clip(self.bias + sum(weight[i] for i in sorted(held)), -30, 30))))

        return score


def fit_weights(rows: list[list[int]], toxic: np.ndarray, swaps: list[tuple[list[int], list[int]]], n: int) -> np.ndarray:
    """Weights and bias (last) by Newton steps on log loss, ridge and counterfactual penalty.

    ``swaps`` holds the features of a text before and after its group mentions were swapped.
    """
    x = np.zeros((len(rows), n + 1))
    x[:, n] = 1
    for i, held in enumerate(rows):
        x[i, held] = 1
    changes = np.zeros((len(swaps), n + 1))
    for i, (before, after) in enumerate(swaps):
        changes[i, before] += 1
        changes[i, after] -= 1
    fixed = 2 * RIDGE * np.eye(n + 1)
    fixed[n, n] = 1e-9
    fixed += 2 * FAIRNESS * changes.T @ changes / max(1, len(swaps))
    w = np.zeros(n + 1)

    def loss(w):
        z = x @ w
        return np.mean(np.logaddexp(0, z) - toxic * z) + w @ fixed @ w / 2

    now = loss(w)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) / len(x) + fixed @ w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + fixed
        step, size = np.linalg.solve(bend + 1e-9 * np.eye(n + 1), slope), 1.0
        while loss(w - size * step) > now and size > 1e-4:
            size /= 2
        w = w - size * step
        before, now = now, loss(w)
        if before - now < 1e-9:
            break
    return w


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on texts that ``labels`` marks 1 (toxic) or 0; rows with other labels or null ids are left out.

    Of more than ``max_labelled`` labels those with the smallest hash of the id are used.
    Without both kinds of label the model gives every text the same score: the share of toxic ones.
    """
    spark = texts.sparkSession
    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
              .orderBy(F.xxhash64("id"), "id", "y").limit(max_labelled))
    # At most max_labelled rows of two numbers, so the broadcast has a fixed bound.
    sample = saved(texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), "id").select("id", "text", "y"), "toxicity_sample")
    size = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_clean:
        share = (n_toxic + 0.5) / (n_toxic + n_clean + 1) if n_toxic else 0.0
        return ToxicityModel(bias=float(np.log(share / (1 - share))) if share else -30.0)

    def held_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                held = [sorted({f for w in words_in(t) for f in features_of(w)}) for t in part["text"]]
                yield pd.DataFrame({"y": np.repeat(part["y"].to_numpy(), [len(h) for h in held]),
                                    "feature": [f for h in held for f in h]})

    counts = (sample.select("text", "y").mapInPandas(held_features, "y int, feature string")
              .groupBy("feature").agg(F.sum("y").alias("bad"), F.count("y").alias("all")))
    bad, clean = F.col("bad") / n_toxic, (F.col("all") - F.col("bad")) / n_clean
    lift = (bad - clean) / F.sqrt(F.col("all") / (n_toxic + n_clean))
    best = counts.filter(F.col("bad") >= LEAST_TEXTS).orderBy(F.desc(F.abs(lift)), "feature").limit(N_FEATURES)
    names = [r["feature"] for r in best.collect()]
    place = {name: i for i, name in enumerate(names)}

    def positions(words: set[str]) -> list[int]:
        return sorted({place[f] for w in words for f in features_of(w) if f in place})

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, y in zip(batch["text"], batch["y"]):
                words = words_in(text)
                swapped = {SWAPS.get(w, w) for w in words}
                out.append((y, positions(words), positions(swapped), swapped != words))
            yield pd.DataFrame(out, columns=["y", "held", "swapped", "mentions"])

    rows = sample.select("text", "y").mapInPandas(
        reduced, "y int, held array<int>, swapped array<int>, mentions boolean").collect()
    rows.sort(key=lambda r: (r["y"], r["held"], r["swapped"]))
    w = fit_weights([r["held"] for r in rows], np.array([r["y"] for r in rows], dtype=float),
                    [(r["held"], r["swapped"]) for r in rows if r["mentions"]], len(names))
    return ToxicityModel({name: float(w[i]) for i, name in enumerate(names)}, float(w[-1]))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Column of scores; a null or empty text gets the score of a text without known words."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score_text = model.scorer()
        for texts in batches:
            yield texts.map(score_text).astype("float64")

    # Nulls reach Python as empty texts, so that the mapping never skips them.
    return score(F.coalesce(text, F.lit("")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and decision for every document: doc_id, held_out, score, predicted.

    A fifth of the ids, chosen by checksum, is held out: their labels are never learned from.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
