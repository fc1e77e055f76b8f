"""Document quality by Bradley-Terry pairwise ranking.

Each preference pair holds a text labelled good and one labelled bad. The model says
that the first wins with probability sigmoid(s(good) - s(bad)), where s is linear in the
texts' features, so the logistic loss needs only feature differences. Every labelled text
stands in at least one pair. The score at the quantile that the labels give (their share of
bad texts) becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.llm.signals import signals
from snaphist.llm.tables import parts, per_batch
from snaphist.operators.common import broadcast_if_small, materialize
from snaphist.operators.history import assign_surrogate_keys

THRESHOLD = 0.7
#: Columns of ``features``.
WIDTH = 10


def features(texts) -> np.ndarray:
    """One row of numbers for each text; none grows without bound with its length."""
    s = signals(texts)
    share = lambda a, b: s[a] / np.maximum(s[b], 1)
    return np.stack(
        [
            s["n_words"] / (s["n_words"] + 20),
            np.minimum(share("word_chars", "n_words"), 30) / 10,
            np.sqrt(np.minimum(share("n_symbols", "n_words"), 4)),
            share("n_repeat_words", "n_words"),
            share("n_dup_lines", "n_lines"),
            s["n_upper"] / np.maximum(s["n_upper"] + s["n_lower"], 1),
            np.sqrt(np.minimum(share("n_shouts", "n_words"), 4)),
            np.minimum(share("n_stops", "n_words"), 1),
            np.sqrt(np.minimum(share("n_digits", "word_chars"), 1)),
            share("n_distinct", "n_words"),
        ],
        1,
    )


@dataclass
class Ranking:
    """Weights of the features, and the raw score at the threshold."""

    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, and THRESHOLD exactly at the cut."""
        z = x @ self.weights - self.cut + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``good`` and features ``x`` of every labelled text.

    ``labels`` has doc_id and quality; rows where either is null are not used. Features are
    taken before the join, so that no text is shuffled.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>"
    found = per_batch(docs.select("doc_id", "text"), schema, lambda b: {"doc_id": b.column(0), "x": list(features(b.column(1)))})
    return found.join(labels.select("doc_id", (F.col("quality") == 1).alias("good")).dropna(), "doc_id")


def preference_pairs(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """``won``, the features of a good text less those of a bad one, for as many pairs as the
    commoner label has texts. Those of the rarer label take turns."""
    turns = min(n_good, n_bad)
    numbered = materialize(assign_surrogate_keys(rows, "good", ["doc_id"], -1, max_orders=2))  # bad ones first
    turn = (F.col("sk") - F.when(F.col("good"), n_bad).otherwise(0)) % turns
    good, bad = (numbered.where(F.col("good") == kind).select(turn.alias("turn"), F.col("x").alias(name)) for kind, name in ((True, "g"), (False, "b")))
    # Few texts with many turns each would gather in few tasks of a shuffled join.
    good, bad = (good, broadcast_if_small(bad, 100_000)) if n_bad <= n_good else (broadcast_if_small(good, 100_000), bad)
    return good.join(bad, "turn").select(F.zip_with("g", "b", lambda g, b: g - b).alias("won"))


def between(scores: DataFrame, n: int, total: int) -> float:
    """The middle between the n-th and the next of ``total`` values of ``score``, in ascending order.

    Approximate quantiles enclose the two, so that few distinct values reach the driver.
    """
    around = [max(n / total - 0.001, 0.0), min(n / total + 0.001, 1.0)]
    low, high = scores.agg(F.percentile_approx("score", around, 10_000)).first()[0]
    n -= scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").count().orderBy("score").toPandas()
    up_to = near["count"].cumsum().to_numpy()
    return float(near["score"].to_numpy()[np.searchsorted(up_to, [n, n + 1])].mean())


def learn(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fit on all labelled texts of ``docs``; see ``labelled_features``.

    With labels of one kind only there are no pairs: every text then gets the same
    score, above the threshold if that kind is good or if there are no labels at all.
    """
    rows = materialize(labelled_features(docs, labels))
    count = {r["good"]: r["count"] for r in rows.groupBy("good").count().collect()}
    n_good, n_bad = count.get(True, 0), count.get(False, 0)
    if not n_good or not n_bad:
        return Ranking(np.zeros(WIDTH), 1.0 if n_bad else -1.0)
    # Each pair in both orders: the good text wins the one and loses the other.
    order = F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("sign")
    signed = preference_pairs(rows, n_good, n_bad).select("won", order)
    games = signed.select((F.col("sign") > 0).cast("double").alias("label"), array_to_vector(F.transform("won", lambda d: d * F.col("sign"))).alias("features"))
    model = LogisticRegression(fitIntercept=False, regParam=penalty, maxIter=200, tol=1e-9).fit(games)
    weights = model.coefficients.toArray()

    @F.arrow_udf("double")
    def raw(x: pa.Array) -> pa.Array:
        return pa.array(x.flatten().to_numpy().reshape(-1, WIDTH) @ weights)

    scores = materialize(rows.select(raw("x").alias("score")))
    return Ranking(weights, between(scores, n_bad, n_good + n_bad))


def scorer(ranking: Ranking) -> Callable[[Column | str], Column]:
    """A column function that scores texts from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([ranking.score(features(x)) for x in parts(texts)] or [np.zeros(0)]))

    return score
