"""Remove every long passage of a corpus that has occurred before, byte for byte.

A passage is any string of ``length`` bytes. Each one is filed under its anchor, the
smallest hash among its short substrings, so equal passages share an anchor. Neighbouring
passages mostly share one as well and form a span, and only spans are shuffled. A span
whose whole content occurred before is a repeat as a whole; those that occurred before in
the same batch of texts are found there, which keeps very common passages apart. Where the spans at one anchor
differ, a match may begin or end within them. There, neighbouring passages are checked
together by the core that they all hold, and only those whose core occurs in another span
are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaphist.llm import words as W
from snaphist.llm.tables import free_name, per_batch
from snaphist.operators.common import materialize

LENGTH = 100
#: Bytes of the substrings among which anchors are chosen.
ANCHOR = 24
PLACE_BITS = np.uint64(20)
#: Bits that ``cores`` keeps of each core's hash, and of the bytes before the anchor.
CORE_BITS, ROOM_BITS = 12, 16


def fixed_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``data[i : i + size]``."""
    starts = np.arange(max(len(data) - size + 1, 0))
    return W.range_hashes(data, starts, starts + size)


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :])


def blocks(length: int) -> list[tuple[int, int]]:
    """Up to four ranges of the number of bytes that a passage holds before its anchor."""
    spare = length - min(ANCHOR, length)
    step = spare // 4 + 1
    return [(low, min(low + step - 1, spare)) for low in range(0, spare + 1, step)]


def spans(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, row, first passage's start in the row, number of passages and
    cores: bits of the hash of each block's core, then the first passage's bytes before
    the anchor."""
    out, size = [], min(ANCHOR, length)
    ends = offsets[1:]
    for lo in range(0, len(data), W.PIECE - length):
        part = data[lo : lo + W.PIECE - 1]
        if len(part) < length:
            break
        keys = fixed_hashes(part, size)
        place = np.arange(len(keys), dtype=np.uint64)
        least = sliding_least((keys >> PLACE_BITS << PLACE_BITS) | place, length - size + 1)[: W.PIECE - length]
        starts = np.arange(len(least))
        rows = np.searchsorted(ends, starts + lo, "right")
        whole = np.flatnonzero(starts + lo + length <= ends[rows])
        if not len(whole):
            continue
        least = least[whole]
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        n = np.diff(np.append(first, len(whole)))
        begin = whole[first]
        end = begin + n - 1 + length
        at = (least[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        core = [(np.maximum(at - low, begin), np.minimum(at + length - high, end)) for low, high in blocks(length)]
        content, *core = np.split(W.range_hashes(part, *map(np.concatenate, zip((begin, end), *core, strict=True))), len(core) + 1)
        cores = (at - begin).astype(np.uint64)
        for k, own in enumerate(core):
            cores |= own >> np.uint64(64 - CORE_BITS) << np.uint64(ROOM_BITS + k * CORE_BITS)
        out.append((keys[at], content, rows[begin], begin + lo - offsets[rows[begin]], n, cores))
    if not out:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def merge_known(doc_id: pa.Array, content: np.ndarray, rows: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the spans that equal an earlier one of the same batch, and join neighbours.

    Returns which spans to keep, which of these are known to repeat, and how many passages
    each now has. However common a span is, a batch leaves one of it to compare.
    """
    if not len(content):
        return np.zeros(0, np.int64), np.zeros(0, bool), n
    place = pc.rank(doc_id, tiebreaker="dense").to_numpy()[rows]
    order = np.lexsort((start, place, content))
    known = np.zeros(len(content), bool)
    known[order[1:][content[order[1:]] == content[order[:-1]]]] = True
    joined = known[1:] & known[:-1] & (rows[1:] == rows[:-1])
    kept = np.flatnonzero(np.concatenate([[True], ~joined]))
    return kept, known[kept], np.add.reduceat(n, kept)


def covered(n: int, marks: list, length: int) -> np.ndarray:
    """Which of ``n`` bytes lie in a marked passage."""
    step = np.zeros(n + 1, np.int32)
    at = np.array([(m["start"], m["start"] + m["n"] - 1 + length) for m in marks], np.int64).reshape(-1, 2)
    np.add.at(step, at[:, 0], 1)
    np.add.at(step, at[:, 1], -1)
    return np.cumsum(step[:-1]) > 0


def compared_runs(found: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, n, again): whole spans that occurred before, and of the others the
    runs of passages whose core another span at the same anchor holds as well."""
    room = F.col("cores").bitwiseAND((1 << ROOM_BITS) - 1).cast("int")
    found, runs = found.withColumn("room", room), []
    for k, (low, high) in enumerate(blocks(length)):
        core = F.shiftrightunsigned("cores", ROOM_BITS + k * CORE_BITS).bitwiseAND((1 << CORE_BITS) - 1)
        held = (F.col("room") >= low) & (F.col("room") - F.col("n") < high)
        found = found.withColumn(f"core_{k}", F.when(~F.col("again") & held, core))
        found = found.withColumn(f"alike_{k}", F.count(f"core_{k}").over(Window.partitionBy("anchor", f"core_{k}")) > 1)
        most, least = F.least("room", F.lit(high)), F.greatest(F.col("room") - F.col("n") + 1, F.lit(low))
        run = F.struct((F.col("start") + F.col("room") - most).alias("start"), (most - least + 1).alias("n"))
        runs.append(F.when(F.col(f"alike_{k}"), run))
    runs = F.when(F.col("again"), F.array(F.struct("start", "n"))).otherwise(F.array_compact(F.array(*runs)))
    return found.select("doc_id", "again", F.inline(runs)).select("doc_id", "start", "n", "again")


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, n): runs of passages that also start earlier.

    Earlier means in a smaller doc_id, or before in the same text. ``start`` counts bytes;
    the run's passages start at ``start`` to ``start + n - 1``. Runs may overlap or repeat.
    A doc_id stands for one text: where its row occurs several times, the copies are not
    compared with each other.
    """
    kind, listing = docs.schema["doc_id"].dataType.simpleString(), free_name(docs, "repeated_runs")
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def cut(batch: pa.RecordBatch) -> dict:
        batch = batch.take(pa.array(np.sort(np.unique(pc.rank(batch.column(0), tiebreaker="dense"), return_index=True)[1])))
        anchor, content, rows, start, n, cores = spans(*W.text_bytes(batch.column(1)), length)
        kept, known, n = merge_known(batch.column(0), content, rows, start, n)
        return {
            "anchor": anchor[kept].view(np.int64),
            "content": pa.array(content[kept].view(np.int64), mask=known),
            "doc_id": batch.column(0).take(pa.array(rows[kept])),
            "start": start[kept],
            "n": n,
            "cores": np.where(known, 0, cores[kept].view(np.int64)),
        }

    order = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    all_ = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = per_batch(texts, f"anchor long, content long, doc_id {kind}, start int, n int, cores long", cut)
    # A span without content is known to repeat and has nothing to be compared with: deal it anywhere.
    found = found.withColumn("anchor", F.when(F.col("content").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor")))
    before = lambda name: F.lag(name).over(order) == F.col(name)
    # The span before may also be the same one, from another copy of the row.
    again = before("content") & ~(before("doc_id") & before("start"))
    found = found.withColumn("again", F.col("content").isNull() | F.coalesce(again, F.lit(False)))
    found = found.withColumn("mixed", F.first("content").over(all_) != F.last("content").over(all_))
    found = materialize(compared_runs(found.where("again or mixed"), length))

    def passages(batch: pa.RecordBatch) -> dict:
        hashes, rows, starts = [], [], []
        for k, (text, marks) in enumerate(zip(batch.column("text"), batch.column(listing), strict=True)):
            if not marks.is_valid:
                continue
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            at = np.concatenate([np.arange(m["start"], m["start"] + m["n"]) for m in marks.as_py()])
            for lo in range(0, len(data), W.PIECE - length):
                own = at[(at >= lo) & (at < lo + W.PIECE - length)]
                hashes.append(W.range_hashes(data[lo : lo + W.PIECE], own - lo, own - lo + length))
                starts.append(own)
                rows.append(np.full(len(own), k))
        join = lambda x, kind: np.concatenate(x) if x else np.zeros(0, kind)
        return {"content": join(hashes, np.uint64).view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(join(rows, np.int64))), "start": join(starts, np.int64)}

    listed = found.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias(listing))
    # All columns and rows, as in ``remove``, so that Spark shuffles the texts once for both.
    single = per_batch(docs.join(listed, "doc_id", "left"), f"content long, doc_id {kind}, start int", passages)
    later = F.rank().over(Window.partitionBy("content").orderBy("doc_id", "start")) > 1
    single = single.withColumn("later", later).where("later").select("doc_id", "start", F.lit(1).alias("n"))
    return found.where("again").select("doc_id", "start", "n").union(single)


def remove(docs: DataFrame, length: int = LENGTH, column: str = "passages_cut", whole_characters: bool = False) -> DataFrame:
    """Add ``column`` to every row: a struct of kept (the remaining bytes), n_bytes,
    n_removed and n_spans.

    Bytes that lie in any repeated passage go; n_spans counts the gaps. With
    ``whole_characters`` a character that a passage's end has halved goes as a whole, so what is
    kept is text again. Passages are judged on the texts as given, not on what is left of them.
    A null text counts as empty, and texts may have any length. Rows that occur several times
    (same doc_id and text) all keep what a single one would.
    """
    listing = free_name(docs, "repeated_runs")
    marks = repeats(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias(listing))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, runs, strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = covered(len(data), own.as_py() or [], length)
            if whole_characters and gone.any():
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                gone = np.bincount(character, gone)[character] > 0
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append({"kept": data[~gone].tobytes(), "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans})
        return pa.array(rows, pa.struct({"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}))

    # Spark may compute a deterministic function anew in every filter on its result, each time in
    # a Python process of its own.
    once = cut.asNondeterministic()
    return docs.join(marks, "doc_id", "left").withColumn(column, once("text", listing)).drop(listing)
