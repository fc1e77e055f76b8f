"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (one to three bytes, across word
borders), weighted by TF-IDF and scaled to length one. Each language has several
centroids, found by clustering its texts, since one language is written in several
manners. The closest centroid by cosine names the language; a text that is far from all
of them is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaphist.llm import words as W
from snaphist.llm.tables import per_batch

DIMENSIONS = 2048
CENTROIDS = 4
#: Different texts of one language that are clustered at most.
MAX_TEXTS = 1000
#: Shares of a language's texts among which the sample is picked first.
SHARES = 64
#: A training text's cosine is above this quantile's value for all but a few texts.
REJECTED_SHARE = 0.005
UNKNOWN = "und"

_random = np.random.default_rng(11)
#: Letters keep a value of their own, all else counts as a space.
SYMBOL = np.where(W.LOWER > 0x7F, W.LOWER, np.where((W.LOWER >= ord("a")) & (W.LOWER <= ord("z")), W.LOWER, 0x20))
TABLES = [_random.integers(0, DIMENSIONS, 256).astype(np.int16)[SYMBOL] for _ in range(6)]


def profile(data: np.ndarray) -> np.ndarray:
    """How often each hashed n-gram occurs in one text."""
    one, pair0, pair1, t0, t1, t2 = TABLES
    grams = [one[data], pair0[data[:-1]] ^ pair1[data[1:]], t0[data[:-2]] ^ t1[data[1:-1]] ^ t2[data[2:]]]
    return np.bincount(np.concatenate(grams), minlength=DIMENSIONS)


def profiles(texts: pa.Array) -> np.ndarray:
    """One row of log-scaled n-gram counts for each text."""
    data, offsets = W.text_bytes(texts)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for k in range(len(texts)):
        out[k] = np.log1p(profile(data[offsets[k] : offsets[k + 1]]))
    return out


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """Spherical k-means: at most ``k`` centroids of length one."""
    centres = x[np.random.default_rng(seed).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = (x @ centres.T).argmax(1)
        centres = unit(np.stack([x[near == j].mean(0) if (near == j).any() else centres[j] for j in range(len(centres))]))
    return centres


@dataclass
class Languages:
    """What prediction needs; a few hundred KB for each language."""

    weights: np.ndarray
    centres: np.ndarray
    names: list[str]
    least: float

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and whether it is too low, for each text."""
        names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for lo in range(0, len(texts), 512):
            part = texts.slice(lo, 512)
            known = np.array([any(map(str.isalpha, x or "")) for x in part.to_pylist()], bool)
            if not len(self.names) or not known.any():
                continue
            cosine = unit(profiles(part) * self.weights) @ self.centres.T
            best = cosine.argmax(1)
            for k in np.flatnonzero(known):
                names[lo + k] = self.names[best[k]]
            score[lo : lo + len(part)] = np.where(known, np.clip(cosine.max(1), 0, 1), 0)
        return names, score, score < self.least


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """log((texts + 1) / (texts with the n-gram + 1)) for every dimension, over all rows."""

    def count(batch: pa.RecordBatch) -> dict:
        held = sum(((profiles(batch.column(0).slice(lo, 512)) > 0).sum(0) for lo in range(0, batch.num_rows, 512)), np.zeros(DIMENSIONS, np.int64))
        return {"dimension": np.arange(-1, DIMENSIONS), "n": np.concatenate([[batch.num_rows], held])}

    found = per_batch(docs.select("text"), "dimension int, n long", count).groupBy("dimension").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(DIMENSIONS + 1)
    n[found["dimension"] + 1] = found["n"]
    return np.log((n[0] + 1) / (n[1:] + 1)).astype(np.float32) + 0.01


def sample(docs: DataFrame, size: int = MAX_TEXTS) -> DataFrame:
    """(lang, text) of at most ``size`` different texts of each language, picked by a hash.

    The smallest hashes are picked among a share of a language's texts first, so that no task
    gets all texts of a common language.
    """
    docs = docs.select("lang", "text", F.xxhash64("text").alias("place"))
    picked = docs.select("lang", "place", F.pmod("place", F.lit(SHARES)).alias("share")).distinct()
    for key in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*key).orderBy("place")
        picked = picked.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= size)
    return docs.join(F.broadcast(picked.select("lang", "place")), ["lang", "place"]).dropDuplicates(["lang", "place"]).select("lang", "text")


def learn(docs: DataFrame) -> Languages:
    """Fit on the rows of ``docs`` (text, lang) where neither is null.

    N-gram weights come from all these rows, centroids from at most MAX_TEXTS different texts of
    each language, picked by a hash of the text. Without rows every text is unknown.
    """
    docs = docs.select("lang", "text").dropna()
    weights = inverse_frequencies(docs)
    vectors = per_batch(sample(docs), "lang string, x binary", lambda b: {"lang": b.column(0), "x": [x.astype(np.float16).tobytes() for x in profiles(b.column(1))]}).toPandas()
    names, centres, near = [], [], []
    for lang, part in sorted(vectors.groupby("lang")["x"], key=lambda kv: kv[0]):
        x = unit(np.stack([np.frombuffer(v, np.float16) for v in part]).astype(np.float32) * weights)
        found = cluster(x, CENTROIDS)
        near.append((x @ found.T).max(1))
        names += [lang] * len(found)
        centres.append(found)
    if not names:
        return Languages(weights, np.zeros((0, DIMENSIONS), np.float32), [], 0.0)
    return Languages(weights, np.concatenate(centres), names, float(np.quantile(np.concatenate(near), REJECTED_SHARE)))


def predict(docs: DataFrame, languages: Languages) -> DataFrame:
    """doc_id, lang_pred, score and ``rejected`` for every row.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    def run(batch: pa.RecordBatch) -> dict:
        names, score, far = languages.predict(batch.column(1))
        return {"doc_id": batch.column(0), "lang_pred": names, "score": score, "rejected": far}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return per_batch(docs.select("doc_id", "text"), f"doc_id {kind}, lang_pred string, score double, rejected boolean", run)
