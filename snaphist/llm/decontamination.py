"""Find benchmark items inside training texts, also when words were changed.

A text that holds an item is aligned with it (Smith-Waterman over words), and the
alignment's score decides. Every change costs the score a word and parts at most one pair
of neighbouring words, so an alignment that is good enough keeps a known number of the
item's pairs. All but one less than that number can be ignored: the rarest of the others
are the seeds that are looked for, and no alignment can do without all of them. How rare
they are only affects the work, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.llm import words as W
from snaphist.llm.tables import per_batch

#: Words that an alignment must keep in any case; fewer may be ordinary prose.
LEAST = 3
#: Share of an item's words that the alignment must keep, after penalties.
SIMILAR = 0.5
#: Items that are searched for in one pass over the texts.
BLOCK = 5_000
#: Seeds found in texts that are looked at together.
HITS = 500_000


#: Only letters, digits and bytes beyond ASCII make up words here.
PLAIN = np.where(np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789")) | (np.arange(256) > 0x7F), np.arange(256), 0x20).astype(np.uint8)
#: Characters of scripts that put no spaces between words. Each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word, without regard to case and punctuation."""
    texts = pc.utf8_lower(texts)
    data, offsets = W.text_bytes(texts)
    if (data >= 0xE0).any():  # the first byte of all these characters
        data, offsets = W.text_bytes(pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED, r" \1 "))
    return W.words(PLAIN[data], offsets, fold=False)[:2]


def best_alignment(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Highest local alignment score (match 1, mismatch and gap -1) and where it ends."""
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def spread(starts: np.ndarray, many: np.ndarray) -> np.ndarray:
    """``many[k]`` numbers from ``starts[k]`` on, for each k in turn."""
    return np.arange(many.sum()) + np.repeat(starts - np.cumsum(many) + many, many)


class Items:
    """The word pairs of one block of items, sorted for binary search."""

    def __init__(self, texts: pa.Array, similar: float):
        self.hashes, self.rows = plain_words(texts)
        self.first = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        self.vocabulary = np.unique(self.hashes)
        self.size = np.diff(self.first)
        self.least = np.maximum(np.ceil(similar * self.size), LEAST).astype(np.int64)

    def choose_seeds(self, counts: np.ndarray) -> None:
        """Rank each item's pairs by ``counts`` (per vocabulary word) and keep what is needed."""
        logs = np.log(np.maximum(counts, 1))[np.searchsorted(self.vocabulary, self.hashes)]
        found, at = W.shingles(self.hashes, self.rows, 2)
        self.pairs, pair = np.unique(found, return_inverse=True)
        item = self.rows[at]
        self.held = np.unique(item * len(self.pairs) + pair)
        order = np.lexsort((logs[at] + logs[at + 1], item))
        rank = np.arange(len(at)) - np.searchsorted(item, item)
        seeds = order[rank <= (self.size - self.least)[item]]
        seeds = seeds[np.argsort(pair[seeds], kind="stable")]
        self.seeds, self.begin = at[seeds], np.searchsorted(pair[seeds], np.arange(len(self.pairs) + 1))

    def places(self, pair: np.ndarray, at: np.ndarray, rows: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """(text row, item row, first word, end) of the parts of texts that hold enough of an item's pairs.

        ``pair`` and ``at`` tell which pairs of items the texts hold, and where.
        """
        many = self.begin[pair + 1] - self.begin[pair]
        for part in np.split(np.arange(len(pair)), np.flatnonzero(np.diff(np.cumsum(many) // HITS)) + 1):
            seed = self.seeds[spread(self.begin[pair[part]], many[part])]
            where, item = np.repeat(at[part], many[part]), self.rows[seed]
            row = rows[where]
            start = np.maximum(where - (seed - self.first[item]) - bounds[row], 0)
            # An alignment has no more gaps than this, so it lies within a step of where the seed puts it.
            step = (self.size - self.least + 1)[item]
            top = len(rows) + 1
            key = np.unique((row * len(self.size) + item) * top + start // step)
            row, item, place = key // top // len(self.size), key // top % len(self.size), key % top
            step = (self.size - self.least + 1)[item]
            lo = bounds[row] + np.maximum(place - 1, 0) * step
            hi = np.minimum(bounds[row] + (place + 2) * step + self.size[item], bounds[row + 1])
            low, high = np.searchsorted(at, lo), np.searchsorted(at, hi - 1)
            able = np.flatnonzero(high - low >= self.least[item] - 1)
            for some in np.split(able, np.flatnonzero(np.diff(np.cumsum((high - low)[able]) // HITS)) + 1):
                n = (high - low)[some]
                wanted = np.repeat(item[some], n) * len(self.pairs) + pair[spread(low[some], n)]
                own = self.held[np.minimum(np.searchsorted(self.held, wanted), len(self.held) - 1)] == wanted
                some = some[np.bincount(np.repeat(np.arange(len(some)), n), own, len(some)) >= self.least[item[some]] - 1]
                yield np.stack([row[some], item[some], lo[some], hi[some]], 1)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(text row, item row, score, last word) of each item found in each text."""
        hashes, rows = plain_words(texts)
        found, at = W.shingles(hashes, rows, 2)
        if not len(self.pairs) or not len(found):
            return
        pair = np.minimum(np.searchsorted(self.pairs, found), len(self.pairs) - 1)
        hit = self.pairs[pair] == found
        bounds, best = np.searchsorted(rows, np.arange(len(texts) + 1)), {}
        for places in self.places(pair[hit], at[hit], rows, bounds):
            for row, i, lo, hi in places.tolist():
                own = self.hashes[self.first[i] : self.first[i + 1]]
                if best.get((row, i), (0,))[0] == len(own):
                    continue
                score, end = best_alignment(hashes[lo:hi], own)
                best[row, i] = max(best.get((row, i), (0, 0)), (score, int(lo - bounds[row]) + end))
        for (row, i), (score, end) in best.items():
            if score >= self.least[i]:
                yield row, i, score / int(self.size[i]), end


def blocks(items: DataFrame, size: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Keys and texts of all items, ``size`` at a time."""
    held: list = []
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        held.append(row)
        if len(held) == size:
            yield pa.array([r[0] for r in held]), pa.array([r[1] for r in held])
            held = []
    if held:
        yield pa.array([r[0] for r in held]), pa.array([r[1] for r in held])


def plain_line(text: Column) -> Column:
    """The words of ``plain_words`` with single spaces between them."""
    apart = F.regexp_replace(F.lower(text), UNSPACED.replace("{", "{Is"), " $1 ")
    return F.trim(F.regexp_replace(apart, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def find_short(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of one or two words that a text holds as a line of its own, or as the whole text."""
    few = lambda line: (line != "") & (F.size(F.split(line, " ")) < LEAST)
    short = items.select("item_id", plain_line(F.col("text")).alias("line")).where(few(F.col("line")))
    if short.isEmpty():
        return docs.join(short, F.lit(False)).select("doc_id", "item_id", F.lit(1.0), F.lit(None).cast("long"))
    lines = docs.select("doc_id", F.explode(F.array_append(F.split("text", "\n"), F.col("text"))).alias("line"))
    lines = lines.where(F.length("line") > 0).select("doc_id", plain_line(F.col("line")).alias("line")).where(few(F.col("line"))).distinct()
    return lines.join(short, "line").select("doc_id", "item_id", F.lit(1.0), F.lit(None).cast("long")).distinct()


def find(docs: DataFrame, items: DataFrame, similar: float = SIMILAR, block: int = BLOCK) -> DataFrame:
    """doc_id, item_id, score and last_word: one row for each item found in each text.

    ``score`` is the share of the item's words that the best alignment keeps, ``last_word``
    the place in the text where it ends. In scripts without spaces, such as Chinese or
    Thai, each character is a word. Every text with a score of at least ``similar``
    is found. The items are searched block by block, each in one pass over all texts. Null
    texts and items hold nothing. Fewer than three words cannot be told from ordinary prose, so
    that many always have to be kept; shorter items count where they are a whole line or text,
    and have no ``last_word``. Rows that occur several times are all searched.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, last_word long"
    out = docs.sparkSession.createDataFrame([], schema)
    for keys, texts in blocks(items, block):
        known = Items(texts, similar)

        def count(batch: pa.RecordBatch, vocabulary: np.ndarray = known.vocabulary) -> dict:
            hashes = plain_words(batch.column(0))[0]
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            seen = np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary)) if len(vocabulary) else np.zeros(0, int)
            held = np.flatnonzero(seen)
            return {"word": np.concatenate([[-1], held]), "n": np.concatenate([[len(hashes)], seen[held]])}

        totals = per_batch(docs.select("text"), "word long, n long", count).groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(len(known.vocabulary) + 1)
        counts[totals["word"] + 1] = totals["n"]
        known.choose_seeds(counts[1:])

        def search(batch: pa.RecordBatch, known: Items = known, keys: pa.Array = keys) -> dict:
            found = list(known.search(batch.column(1)))
            take = lambda k: pa.array([x[k] for x in found], pa.int64())
            return {"doc_id": batch.column(0).take(take(0)), "item_id": keys.take(take(1)), "score": [x[2] for x in found], "last_word": take(3)}

        out = out.union(per_batch(docs.select("doc_id", "text"), schema, search))
    return out.union(find_short(docs, items))
