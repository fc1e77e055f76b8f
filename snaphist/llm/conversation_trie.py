"""The trie of conversations that start alike, with totals for every subtree.

A node is one distinct sequence of first turns. Chats that share an opening (a system
prompt, a retried question) share its nodes, so a model that keeps the state of a common
opening has to read it only once; ``saved_tokens`` says how much that spares below a node.

Subtree totals are passed up by time-forward processing: a task gets a shard of the trie
sorted by depth, deepest first, and a priority queue hands each node what its children
sent. A shard holds a range of conversations with all their turns, so only the shard's
first conversation can start in an earlier shard. What arrives at such a shard root is
passed on from shard to shard, and what shards found for the same node is added up.

No conversation, node or opening has to fit into one task: ranges cut long conversations,
and common nodes are summed before the shuffle. Only the digest of the conversations that
end at one node is read by a single task, as a stream.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaphist.operators.common import materialize

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "x", "y"]


def in_pieces(rows: DataFrame, *order: str) -> DataFrame:
    """Deal rows to tasks by ranges of ``order`` and number the ranges in ``piece``."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *order).withColumn("piece", F.spark_partition_id())


def running(rows: DataFrame, order: list[str], how: Callable[[Column | str], Column], **values: Column) -> DataFrame:
    """Add the totals of ``values`` over each conversation up to each row.

    ``rows`` come from ``in_pieces``. Every piece is summed by itself; the few conversations
    that began in an earlier piece, at most one for each piece, add what came before.
    """
    key, rows = ["conv_id", "piece"], rows.withColumns(values)
    here = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*key).agg(*(how(v).alias(v) for v in values))
    carried = sums.select(*key, *(how(v).over(before).alias(f"{v}_before") for v in values)).where(F.col(f"{next(iter(values))}_before").isNotNull())
    rows = rows.withColumns({v: how(v).over(here) for v in values}).join(F.broadcast(carried), key, "left")
    both = {v: how_two(how, F.col(v), F.coalesce(F.col(f"{v}_before"), F.lit(0))) for v in values}
    return rows.withColumns(both).drop(*(f"{v}_before" for v in values))


def how_two(how: Callable, a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b) if how is F.bit_xor else a + b


def paths(turns: DataFrame) -> DataFrame:
    """One row per turn: its node, the node above and the words of its text.

    A node is named by its depth and two hashes over all turns down to it.
    """
    said = [F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))]
    hashed = turns.select("conv_id", "turn", *(F.xxhash64(F.lit(k), *said).alias(n) for k, n in enumerate("ab")), F.regexp_count(said[1], F.lit(WORD)).alias("words"))
    order = ["turn", "a", "b"]
    rows = materialize(in_pieces(hashed, "conv_id", *order))
    rows = running(rows, order, F.sum, depth=F.lit(1).cast("long"))
    own = {n: F.xxhash64(F.lit(k), "depth", "a", "b") for k, n in enumerate(("own_x", "own_y"))}
    rows = running(rows.withColumns(own), order, F.bit_xor, x=F.col("own_x"), y=F.col("own_y"))
    above = {"above_x": F.col("x").bitwiseXOR(F.col("own_x")), "above_y": F.col("y").bitwiseXOR(F.col("own_y"))}
    return materialize(rows.withColumns(above).select("conv_id", "piece", *NODE, "above_x", "above_y", "words"))


def pass_up(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Subtree totals of one shard's nodes.

    ``rows`` hold a node's depth, x and y, those of the node above it, a conversation, and the leaves
    and saved tokens to count here, sorted by depth (deepest first), x and y; a node may
    have many rows. Yields (conversation, depth, x, y, leaves, saved, whether the node is in
    this shard); totals for nodes above the shard come out with the last one false.
    """
    queue: list[tuple] = []
    for (depth, x, y, up_x, up_y), same in groupby(rows, lambda r: r[:5]):
        leaves = saved = 0
        for *_, conv, more_leaves, more_saved in same:
            leaves, saved = leaves + more_leaves, saved + more_saved
        while queue and queue[0][:3] <= (-depth, x, y):
            *at, sender, more_leaves, more_saved = heapq.heappop(queue)
            if at == [-depth, x, y]:
                leaves, saved = leaves + more_leaves, saved + more_saved
            else:
                yield sender, -at[0], at[1], at[2], more_leaves, more_saved, False
        yield conv, depth, x, y, leaves, saved, True
        heapq.heappush(queue, (1 - depth, up_x, up_y, conv, leaves, saved))
    for up, x, y, sender, leaves, saved in sorted(queue):
        yield sender, -up, x, y, leaves, saved, False


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for lo in range(0, len(batch), 20_000):
            yield from zip(*(c.to_pylist() for c in batch.slice(lo, 20_000).columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == 20_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)
            part = []
    if part:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def subtree_totals(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved tokens below every node, in parts that have to be added up.

    A node's own share is counted where its smallest conversation has it.
    """
    own = nodes.select("conv_id", "depth", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("leaves", "saved")}
    shards = rows.drop("words").join(own, ["conv_id", "depth"], "left").withColumns(zero)
    shards = shards.repartition("piece").sortWithinPartitions("piece", F.desc("depth"), "x", "y")
    shards = shards.select("piece", *NODE, "above_x", "above_y", "conv_id", "leaves", "saved")
    names = ["piece", "conv_id", *NODE, "leaves", "saved"]
    schema = pa.schema([*((n, pa.int64()) for n in names), ("inside", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((piece, *row) for piece, shard in groupby(rows_of(batches), lambda r: r[0]) for row in pass_up(r[1:] for r in shard))
        yield from batches_of(found, schema)

    passed = materialize(shards.mapInArrow(run, ", ".join(f"{n} long" for n in names) + ", inside boolean"))
    # At most one shard root for each piece: the conversation that began before it.
    roots = passed.where("not inside and depth > 0").groupBy("conv_id", "piece").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    later = Window.partitionBy("conv_id").orderBy("piece")
    rest = later.rowsBetween(0, Window.unboundedFollowing)
    roots = roots.select("conv_id", F.sum("leaves").over(rest).alias("leaves"), F.sum("saved").over(rest).alias("saved"), F.col("piece").alias("until"), F.coalesce(F.lag("piece").over(later), F.lit(-1)).alias("since"))
    reached = rows.join(F.broadcast(roots), "conv_id").where("piece >= since and piece < until")
    top = roots.where("since < 0").select(*(F.lit(0).cast("long").alias(c) for c in NODE), "leaves", "saved")
    parts = [passed.where("inside or depth = 0"), reached, top]
    return parts[0].select(*NODE, "leaves", "saved").union(parts[1].select(*NODE, "leaves", "saved")).union(parts[2])


def digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each node, ascending and comma-joined.

    Ranges of them are joined to strings first; a single task then reads a node's strings in
    their order, holding one at a time.
    """
    joined = in_pieces(ends, *NODE, "conv_id").groupBy("piece", *NODE).agg(F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    joined = joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids")
    schema = pa.schema([*((n, pa.int64()) for n in NODE), ("ends", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for node, parts in groupby(rows_of(batches), lambda r: r[:3]):
                digest = hashlib.sha256(next(parts)[3].encode())
                for part in parts:
                    digest.update(b"," + part[3].encode())
                yield *node, digest.hexdigest()

        yield from batches_of(found(), schema)

    return joined.mapInArrow(run, ", ".join(f"{n} long" for n in NODE) + ", ends string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list further conv_ids, which have no turns and count at the root
    only. Turns of a conversation follow in the order of ``turn``, null first; turns with
    the same number follow in the order of a hash of what they say, and repeated rows are
    turns of their own. A null role or text counts as empty. Other columns are ignored. An
    empty table gives no rows.

    Columns: conv_id (the smallest conversation that starts with the node's turns), depth,
    parent_conv_id (null at the root), n_convs, n_children, n_leaves, saved_tokens and
    ends_sha256 (of the conversations that have no further turn).
    """
    rows = paths(turns)
    known = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(conversations.select("conv_id"))
    root = [F.lit(0).cast("long").alias(c) for c in (*NODE, "above_x", "above_y", "words")]
    members = rows.drop("piece").union(known.distinct().select("conv_id", *root))
    ends = materialize(members.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", "conv_id"))
    ended = ends.select(F.lit(None).cast("long").alias("conv_id"), *NODE, *(F.lit(None).cast("long") for _ in range(3)), F.lit(1).alias("ends"))
    nodes = materialize(
        members.withColumn("ends", F.lit(0)).union(ended).groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("conv_id").alias("n_convs"),
            F.sum("ends").alias("n_ends"),
            *(F.max(c).alias(c) for c in ("above_x", "above_y", "words")),
        )
    )
    none, no_text = F.lit(0).cast("long"), F.lit(None).cast("string")
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_x").alias("x"), F.col("above_y").alias("y")]
    facts = subtree_totals(rows, nodes).select(*NODE, "leaves", "saved", none.alias("children"), no_text.alias("ends"))
    facts = facts.union(nodes.where("depth > 0").select(*above, none, none, F.lit(1).cast("long"), no_text))
    facts = facts.union(nodes.where("depth = 0").select(*NODE, (F.col("n_convs") == F.col("n_ends")).cast("long"), none, none, no_text))
    facts = facts.union(digests(ends).select(*NODE, none, none, none, "ends"))
    facts = facts.groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("leaves", "saved", "children")), F.max("ends").alias("ends"))
    top = nodes.where("depth = 0").first()
    parents = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("parent"))
    full = nodes.join(facts, NODE).join(parents, ["depth", "above_x", "above_y"], "left")
    return full.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") == 1, F.lit(top and top["conv_id"]).cast("long")).otherwise(F.col("parent")).alias("parent_conv_id"),
        "n_convs",
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
