"""A hidden Markov language model, trained and evaluated over a whole corpus.

Hidden states emit word classes, and each class emits its words. Frequent words are
classes of their own; the others share one class for each ending. There are at most
FREQUENT + ENDINGS + 1 classes however large the vocabulary grows, so the model's tables
stay small, while the words' own probabilities rest on counts of the whole corpus.

Training is Baum-Welch: each task turns its texts into expected counts, Spark adds them
up, and the driver makes the next tables from the sums. The probability of a text is
exact, summed over all state paths by the scaled forward recursion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaphist.llm import words as W
from snaphist.llm.tables import per_batch
from snaphist.operators.common import materialize

STATES, ROUNDS = 8, 5
#: A word with more than 1 / FREQUENT of all tokens is a class; one with more than
#: 1 / KNOWN of them has its count sent to every task. Both lists are bounded by that.
FREQUENT, KNOWN = 4096, 131_072
ENDINGS = 1024
#: Longer texts are worked on in parts of so many tokens, side by side.
PART = 1024
#: Tokens after which products of probabilities are scaled; so many stay far from underflow.
SCALED = 8
#: Parts that are worked on side by side, few enough for a processor's cache.
BLOCK = 512
#: The token after the last word of every text.
END = np.uint64(0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an END after each text, the endings' numbers, and each text's first token."""
    data, offsets = W.text_bytes(texts)
    hashes, rows, _, ends = W.words(data, offsets)
    last = W.LOWER[data[ends - 1]].astype(np.int64) * 256 + W.LOWER[data[np.maximum(ends - 2, 0)]]
    after = np.cumsum(np.bincount(rows, minlength=len(texts)))
    ending = (last * 40503 >> 4) % ENDINGS
    return np.insert(hashes, after, END), np.insert(ending, after, 0), np.concatenate([[0], after + np.arange(1, len(texts) + 1)])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all rows of ``texts`` (one column)."""

    def run(batch: pa.RecordBatch) -> dict:
        hashes, ending, _ = tokens(batch.column(0))
        word, first, n = np.unique(hashes, return_index=True, return_counts=True)
        return {"word": word.view(np.int64), "ending": ending[first], "n": n}

    return per_batch(texts, "word long, ending int, n long", run).groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Classes:
    """Word classes and what is known everywhere about word counts."""

    total: int
    distinct: int
    known: np.ndarray
    counts: np.ndarray
    #: Class of each known word, or -1 for the class of its ending.
    own: np.ndarray
    #: log10 of the tokens plus words plus one of each class.
    size: np.ndarray

    def __post_init__(self):
        self.n = len(self.size)

    def of(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; -1 counts are not known here."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[at] == hashes
        return np.where(hit & (self.own[at] >= 0), self.own[at], ending), np.where(hit, self.counts[at], -1)


def make_classes(counted: DataFrame) -> Classes:
    """Choose the classes from the output of ``count_words``."""
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = counted.where(F.col("n") * KNOWN > total).select("word", "n").toPandas()
    order = np.argsort(rows["word"].to_numpy(np.int64).view(np.uint64))
    known, counts = rows["word"].to_numpy(np.int64).view(np.uint64)[order], rows["n"].to_numpy(np.int64)[order]
    if not len(known):
        known, counts = np.array([END]), np.array([0])
    frequent = (counts * FREQUENT > total) | (known == END)
    own = np.where(frequent, ENDINGS + np.cumsum(frequent) - 1, -1)
    size = np.zeros(ENDINGS + frequent.sum())
    rest = counted.where((F.col("n") * FREQUENT <= total) & (F.col("word") != int(END)))
    for ending, n, different in rest.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        size[ending] = n + different
    return Classes(total, distinct, known, counts, own, np.log10(size + 1))


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first(cls, weights: np.ndarray, states: int = STATES, seed: int = 5) -> Model:
        """States that differ a little at random and tend to last."""
        emit = weights[:, None] * np.random.default_rng(seed).uniform(0.3, 1.7, (len(weights), states))
        move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))


def steps(starts: np.ndarray, lengths: np.ndarray):
    """Longest sequences first; for each step, the places of the tokens still there."""
    order = np.argsort(-lengths, kind="stable")
    begin, longest = starts[order], lengths[order]
    left = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")
    return order, [begin[:m] + t for t, m in enumerate(left)]


def log_probability(model: Model, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each class sequence, over all state paths."""
    order, places = steps(starts, lengths)
    out = np.zeros(len(starts))
    state = np.tile(model.start, (len(starts), 1))
    for t, at in enumerate(places):
        state = (state[: len(at)] @ model.move if t else state) * model.emit[classes[at]]
        scale = state.sum(1)
        state /= scale[:, None]
        out[: len(at)] += np.log10(scale)
    back = np.empty(len(out))
    back[order] = out
    return back


def carried(model: Model, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the parts of a text need to know of each other.

    ``opens`` tells which parts begin a text. Returned are, for each part, how likely each
    state is at the end of the part before, given all tokens so far, and how likely each
    state at the part's own end makes the tokens that follow (up to a factor).
    """
    states = len(model.start)
    before, later = np.zeros((len(starts), states)), np.ones((len(starts), states))
    long = np.flatnonzero(~opens | ~np.append(opens[1:], True))
    # Each part as one matrix: from the state before it to the state at its end.
    passed = {}
    for lo in range(0, len(long), BLOCK):
        some = long[lo : lo + BLOCK]
        order, places = steps(starts[some], lengths[some])
        way = np.where(opens[some[order], None, None], np.eye(states), model.move)
        for t, at in enumerate(places):
            now = way[: len(at)]
            if t:
                now[:] = (now.reshape(-1, states) @ model.move).reshape(now.shape)
            now *= model.emit[classes[at]][:, None, :]
            if t % SCALED == 0:
                now /= now.sum((1, 2), keepdims=True)
        passed.update(zip(some[order], way, strict=True))
    for k in long:
        if not opens[k]:
            state = (model.start if opens[k - 1] else before[k - 1]) @ passed[k - 1]
            before[k] = state / state.sum()
    for k in long[::-1]:
        if not opens[k]:
            chance = passed[k] @ later[k]
            later[k - 1] = chance / chance.sum()
    return before, later


def expected_counts(model: Model, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opens: np.ndarray, before: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions of some parts of texts, as one flat array.

    The last three arguments are those and the results of ``carried``. The move into a
    part counts with it, and only parts that begin a text count as starts.
    """
    order, places = steps(starts, lengths)
    opens, before, later = opens[order], before[order], later[order]
    seen, scales = [], []
    state = np.where(opens[:, None], model.start, before @ model.move)
    for t, at in enumerate(places):
        state = state[: len(at)] @ model.move if t else state
        state *= model.emit.take(classes[at], 0)
        scales.append(state.sum(1, keepdims=True) if t % SCALED == 0 else None)
        if scales[t] is not None:
            state /= scales[t]
        seen.append(state)
    move, ahead = np.zeros_like(model.move), np.ones((0, len(model.start)))
    for t in range(len(places) - 1, -1, -1):
        going = len(ahead)
        move += seen[t][:going].T @ ahead
        ends = later[going : len(seen[t])]
        ahead = np.concatenate([ahead @ model.move.T, ends / (seen[t][going:] * ends).sum(1, keepdims=True)])
        seen[t] *= ahead
        ahead *= model.emit.take(classes[places[t]], 0)
        if scales[t] is not None:
            ahead /= scales[t]
    move += before.T @ ahead
    at, share = classes[np.concatenate(places)], np.concatenate(seen)
    emit = np.stack([np.bincount(at, share[:, k], minlength=len(model.emit)) for k in range(share.shape[1])], 1)
    return np.concatenate([seen[0][opens].sum(0), (move * model.move).ravel(), emit.ravel()])


def text_counts(model: Model, classes: np.ndarray, borders: np.ndarray, part: int = PART) -> np.ndarray:
    """Expected counts of whole texts, the k-th from ``borders[k]`` to ``borders[k + 1]``."""
    cuts = np.unique(np.concatenate([borders, *(np.arange(a, b, part) for a, b in zip(borders[:-1], borders[1:], strict=True) if b - a > part)]))
    starts, lengths = cuts[:-1], np.diff(cuts)
    opens = np.isin(starts, borders)
    before, later = carried(model, classes, starts, lengths, opens)
    total = np.zeros(len(model.start) + model.move.size + model.emit.size)
    for lo in range(0, len(starts), BLOCK):
        some = slice(lo, lo + BLOCK)
        total += expected_counts(model, classes, starts[some], lengths[some], opens[some], before[some], later[some])
    return total


def train(coded: DataFrame, size: int, weights: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all rows of ``coded`` (classes: packed 16-bit numbers)."""
    model = Model.first(weights, states)
    for _ in range(rounds):

        def expect(batch: pa.RecordBatch, model: Model = model) -> dict:
            data, offsets = W.row_bytes(batch.column(0))
            total = text_counts(model, data.view(np.uint16), offsets // 2)
            held = np.flatnonzero(total)
            return {"place": held, "n": total[held]}

        found = per_batch(coded.select("classes"), "place int, n double", expect).groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(states + states * states + size * states)
        total[found["place"]] = found["n"]
        start, move, emit = np.split(total, [states, states + states * states])
        move, emit = move.reshape(states, states) + 0.1, emit.reshape(size, states) + weights[:, None]
        model = Model((start + 1) / (start + 1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score(docs: DataFrame, training: str, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every row of ``docs``; the model learns from rows where ``training`` holds.

    Columns: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one unigram model) and score (this model), both log10 probabilities
    of the whole text with its end. A null text is an empty one: just the end. Repeated rows
    are scored each by itself, and each counts in training. Texts of any length are scored
    and learned from as a whole.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = materialize(count_words(docs.where(training).select("text")))
    classes = make_classes(counted)

    def code(batch: pa.RecordBatch) -> dict:
        """What each task can tell by itself, and the rare words, whose counts it lacks."""
        hashes, ending, borders = tokens(batch.column(1))
        group, n = classes.of(hashes, ending)
        row = np.repeat(np.arange(batch.num_rows), np.diff(borders))
        add = lambda x: np.bincount(row, x, minlength=batch.num_rows)
        rare = n < 0
        shared = group < ENDINGS
        counts = np.log10(np.maximum(n, 0) + 1.0)
        cuts = np.searchsorted(row[rare], np.arange(batch.num_rows + 1)).astype(np.int32)
        return {
            "doc_id": batch.column(0),
            "row": batch.column(3),
            "trained": batch.column(2),
            "classes": W.packed(group.astype(np.uint16), borders),
            "n_tokens": np.diff(borders),
            "n_seen": add(~rare & (n > 0)).astype(np.int64),
            "base": add(counts),
            "words": add(shared * (counts - classes.size[group])),
            "rare": pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes[rare].view(np.int64))),
        }

    schema = f"doc_id {kind}, row long, trained boolean, classes binary, n_tokens long, n_seen long, base double, words double, rare array<long>"
    coded = materialize(per_batch(docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(False)).alias("trained"), F.monotonically_increasing_id().alias("row")), schema, code))
    weights = np.full(classes.n, 1e-3)
    model = train(coded.where("trained"), classes.n, weights + 10**classes.size / max(classes.total, 1), states, rounds)

    def evaluate(batch: pa.RecordBatch) -> dict:
        data, offsets = W.row_bytes(batch.column(1))
        found = log_probability(model, data.view(np.uint16), offsets[:-1] // 2, np.diff(offsets) // 2)
        return {"doc_id": batch.column(0), "path": found, **{n: batch.column(n) for n in ("row", "n_tokens", "n_seen", "base", "words")}}

    whole = per_batch(coded.select("doc_id", "classes", "row", "n_tokens", "n_seen", "base", "words"), f"doc_id {kind}, row long, path double, n_tokens long, n_seen long, base double, words double", evaluate)
    rare = coded.select("row", F.explode("rare").alias("word")).join(counted.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_seen"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    norm = float(np.log10(classes.total + classes.distinct + 1))
    more = lambda name: F.coalesce(name, F.lit(0))
    return whole.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_seen") + more("rare_seen")).alias("n_known"),
        F.lit(classes.total).cast("long").alias("train_tokens"),
        (F.col("base") + more("rare_log") - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("path") + F.col("words") + more("rare_log")).alias("score"),
    )
