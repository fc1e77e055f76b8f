"""Exact similarity join of texts by the Jaccard distance of their word shingles.

The distance is a metric, so pivots can divide a set of texts into Voronoi regions: a
text belongs to its nearest pivot, and is also placed in every region where its distance
is at most twice the join radius larger, which is as far as a partner can lie across the
border. Regions are divided again until they are small or stop shrinking.

Unrelated texts share no shingle, so they all lie at distance 1 from any pivot and no
pivot separates them. Anchors therefore come first. Two linked sets differ in few
shingles; when the shingle space is cut into more blocks than that, the sets agree on a
whole block. Texts with a common block are near each other, unless what they share is one
long passage; for that, coarse histograms of the shingles give a lower bound of the
distance. Texts that are still close form the regions in which pivots go on. Every step
keeps all linked pairs, so the result is exact.

Spark divides a region that is too large for one task: its members are dealt out, each
task measures its share against the same pivots, and the cells are regions of their own.
Texts made from one template may all lie equally far from each other, where pivots do not
help. Linked sets share one of their rarest shingles, and those part such texts.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaphist.llm import words as W
from snaphist.llm.components import components
from snaphist.llm.tables import per_batch
from snaphist.operators.common import materialize

SHINGLE = 4
#: Two sets link when 100 * common >= SIMILAR * all.
SIMILAR = 85
#: Shingles that one task joins at a time; larger regions are dealt out in tiles.
TILE = 4_000_000
PIVOTS, SMALL = 8, 64
#: Most texts with one common block that are compared by histograms. More go on as one region.
CROWD = 4000


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data, offsets = W.text_bytes(texts)
    hashes, rows, _, _ = W.words(data, offsets)
    found, at = W.shingles(hashes, rows, size)
    cuts = np.searchsorted(rows[at], np.arange(len(texts) + 1))
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    out = []
    for k in range(len(texts)):
        if cuts[k] < cuts[k + 1]:
            out.append(np.unique(found[cuts[k] : cuts[k + 1]]))
        else:
            own = hashes[first[k] : first[k + 1]]
            out.append(W.mix((own * W.FACTORS[: len(own)]).sum(keepdims=True) + W.FACTORS[len(own)]) if len(own) else own)
    return out


def size_classes(similar: int, top: int = 1 << 40) -> tuple[list[int], list[int], list[int]]:
    """Smallest set size of each class, how many shingles linked sets of it may differ in,
    and spare blocks: about twice as many as stay empty in the class's smallest sets."""
    if similar < 75:
        raise ValueError("blocks hold too few shingles to find pairs that are less than 75 % similar")
    lows = [1]
    while lows[-1] < top:
        lows.append(max(lows[-1] + 1, lows[-1] * 7 // 5))
    differ = [(100 - similar) * 2 * (high - 1) // (100 + similar) for high in lows[1:]]
    spare = [1 + math.ceil(2 * math.exp(-similar * low / (110 * d)) * d) if d else 0 for low, d in zip(lows, differ, strict=False)]
    return lows, differ, spare


def anchors(found: np.ndarray, similar: int, classes: tuple[list[int], list[int], list[int]]) -> np.ndarray:
    """Hashes of blocks, one of which any linked set has too.

    The larger set's size class fixes the blocks, so a set also takes part in the classes
    of its possible larger partners. A block without shingles says nothing; the spare
    blocks make up for a few of them, and a set with more empty ones is cut in another
    way as well, until a cut is good for it.
    """
    lows, differ, spares = classes
    out, n = [], len(found)
    c = int(np.searchsorted(lows, n, "right")) - 1
    while n * 100 >= similar * lows[c]:
        if differ[c]:  # sets that may not differ at all are equal, which needs no anchor
            spare, blocks = spares[c], differ[c] + 1 + spares[c]
            for cut in range(1, 1000):
                values = found if cut == 1 else np.sort(W.mix(found + np.uint64(cut)))
                block = ((values >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
                starts = np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))
                out.append(W.mix(np.add.reduceat(W.mix(values), starts) + np.uint64((c * 1000 + cut) * int(W.FACTORS[0]) % (1 << 64)) + block[starts] * W.FACTORS[1]))
                if blocks - len(starts) <= spare:
                    break
        c += 1
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def identity(found: np.ndarray) -> np.uint64:
    """One number that stands for a whole set."""
    return W.mix(W.mix(found).sum(keepdims=True) + np.uint64(len(found)))[0]


def histogram(found: np.ndarray) -> np.ndarray:
    """Shingles in each of 2 ** k buckets, about eight in one.

    No two sets differ in fewer shingles than their histograms do.
    """
    buckets = max(64, 1 << (len(found) // 8).bit_length())
    return np.minimum(np.bincount((found & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets), 32_767).astype(np.int16)


def folded(counts: np.ndarray, buckets: int) -> np.ndarray:
    """The same histogram with fewer buckets."""
    return counts.astype(np.int32).reshape(-1, buckets).sum(0)


def close_pairs(group: np.ndarray, n: np.ndarray, counts: list[np.ndarray], similar: int) -> tuple[list[int], list[int]]:
    """Rows that connect all sets of a group that may link; ``group`` is sorted.

    Only a chain of pairs is given for each cluster, not all pairs in it.
    """
    left, right = [], []
    bounds = np.flatnonzero(np.diff(group)) + 1
    for lo, hi in zip([0, *bounds], [*bounds, len(group)], strict=True):
        buckets = min((len(x) for x in counts[lo:hi]), default=1)
        table = np.array([folded(x, buckets) for x in counts[lo:hi]])
        size, root = n[lo:hi], np.arange(hi - lo)
        for i in range(hi - lo - 1):
            other = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
            apart = np.abs(table[other] - table[i]).sum(1)
            for j in np.unique(root[other[apart * (100 + similar) <= (100 - similar) * (size[other] + size[i])]]):
                left.append(lo + i)
                right.append(lo + j)
                root[root == j] = root[i]
    return left, right


class Region:
    """Links among the sets of one region, found by pivots."""

    def __init__(self, sets: list[np.ndarray], similar: int):
        self.sizes = np.array([len(x) for x in sets])
        _, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.mark = np.zeros(self.flat.max() + 1, bool)
        self.similar, self.radius = similar, 1 - similar / 100
        self.root = np.arange(len(sets))

    def distances(self, pivot: int, members: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance from the pivot to each member, and whether they link."""
        own = self.flat[self.starts[pivot] : self.starts[pivot + 1]]
        self.mark[own] = True
        common = np.add.reduceat(self.mark[flat], starts, dtype=np.int64)
        self.mark[own] = False
        union = self.sizes[members] + self.sizes[pivot] - common
        return 1 - common / union, 100 * common >= self.similar * union

    def link(self, members: np.ndarray) -> None:
        low = self.root[members].min()
        self.root[np.isin(self.root, self.root[members])] = low

    def join(self, members: np.ndarray) -> None:
        flat = np.concatenate([self.flat[self.starts[k] : self.starts[k + 1]] for k in members])
        starts = np.cumsum(self.sizes[members]) - self.sizes[members]
        if len(members) > SMALL:
            far, pivot, seen = np.full(len(members), 2.0), members[0], []
            for _ in range(PIVOTS):
                distance, linked = self.distances(pivot, members, flat, starts)
                self.link(members[linked])
                seen.append(distance)
                far = np.minimum(far, distance)
                pivot = members[far.argmax()]
            table = np.stack(seen)
            home = table.argmin(0)
            inside = table <= far + 2 * self.radius + 1e-9
            cells = [members[inside[j]] for j in range(PIVOTS) if (home == j).any()]
            if sum(len(x) ** 2 for x in cells) < 0.7 * len(members) ** 2:
                for cell in cells:
                    if len(cell) > 1:
                        self.join(cell)
                return
        self.compare(members, flat, starts)

    def compare(self, members: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> None:
        """Take each member as a pivot, unless an earlier one has settled its links.

        A set at distance d from a pivot has its partners within d + radius of it. If all
        sets in that ball are in the set's own component, nothing is left to find.
        """
        open_ = np.ones(len(members), bool)
        for k in range(len(members)):
            if not open_[k]:
                continue
            distance, linked = self.distances(members[k], members, flat, starts)
            self.link(members[linked])
            root = self.root[members]
            outside = distance[root != root[k]].min(initial=2.0)
            open_ &= ~(linked & (distance + self.radius + 1e-9 < outside))
            open_[k] = False


def region_links(texts: pa.Array, size: int, similar: int) -> np.ndarray:
    """For each text of a region, the row number of its component's first text."""
    region = Region(shingle_sets(texts, size), similar)
    region.join(np.arange(len(texts)))
    return region.root


def measure(table: pa.Table, size: int, similar: int) -> dict:
    """Distances of a share of a region's members from the region's pivots, a row for each pair."""
    table = table.sort_by([("pivot", "ascending"), ("node", "ascending")])
    number, node = table["pivot"].to_numpy(), table["node"].to_numpy()
    region = Region(shingle_sets(table["text"].combine_chunks(), size), similar)
    pivots, members = np.flatnonzero(number >= 0), np.arange(len(node))
    share = number < 0
    pairs = [region.distances(k, members, region.flat, region.starts[:-1]) for k in pivots] if share.any() else []
    distance = np.array([d[share] for d, _ in pairs]).reshape(len(pairs), -1)
    return {
        "node": np.tile(node[share], len(pairs)),
        "pivot": np.repeat(number[pivots][: len(pairs)], share.sum()),
        "centre": np.repeat(node[pivots][: len(pairs)], share.sum()),
        "distance": distance.ravel(),
        "nearest": np.tile(distance.min(0), len(pairs)) if pairs else distance.ravel(),
        "linked": np.concatenate([linked[share] for _, linked in pairs]) if pairs else np.zeros(0, bool),
    }


def cells(members: DataFrame, texts: DataFrame, size: int, similar: int, limit: int, turn: int) -> tuple[DataFrame, DataFrame]:
    """Divide each region of ``members`` (node, region, n) among pivots.

    Returned are links (u, v) between members and pivots, and the members of the new
    regions, with ``whole`` where pivots did not help and the region stays as it was. A
    member is left out once all that may link with it are known to link with one pivot,
    and so are the pivots. Half of them are the smallest sets: a text that holds little
    beyond a template is close to all others made from it.
    """
    reach = 1 - similar / 100 + 1e-9
    chunks = members.groupBy("region").agg(F.ceil(2 * F.sum("n") / limit).alias("chunks"), F.count("*").alias("many"))
    first = lambda *order: members.withColumn("place", F.row_number().over(Window.partitionBy("region").orderBy(*order))).where(F.col("place") <= PIVOTS // 2).drop("place")
    chosen = first("n", "node").union(first(F.xxhash64("node", F.lit(turn)), "node")).distinct()
    pivots = chosen.withColumn("pivot", F.row_number().over(Window.partitionBy("region").orderBy("node")) - 1)
    everywhere = pivots.join(chunks, "region").select("region", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), "node", "pivot")
    dealt = members.join(chunks, "region").select("region", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"), "node", F.lit(-1).alias("pivot"))

    def compare(table: pa.Table) -> pa.Table:
        made = measure(table, size, similar)
        return pa.table({"region": np.full(len(made["node"]), table["region"][0].as_py()), **made})

    shares = dealt.union(everywhere).join(texts, "node").select("region", "chunk", "node", "pivot", "text").groupBy("region", "chunk")
    measured = materialize(shares.applyInArrow(compare, "region long, node long, pivot int, centre long, distance double, nearest double, linked boolean"))

    outside = measured.groupBy("region", "pivot").agg(F.coalesce(F.min(F.when(~F.col("linked"), F.col("distance"))), F.lit(9.0)).alias("outside"))
    settled = (F.col("node") == F.col("centre")) | F.col("linked") & (F.col("distance") + reach < F.col("outside"))
    inside = F.when(F.col("distance") <= F.col("nearest") + 2 * reach, F.col("pivot"))
    open_ = measured.join(outside, ["region", "pivot"]).groupBy("region", "node").agg(
        F.max(settled).alias("settled"), F.collect_set(inside).alias("cells"), F.min(F.struct("distance", "pivot"))["pivot"].alias("home")
    )
    open_ = materialize(open_.where("not settled").drop("settled"))
    crowded = open_.select("region", F.explode("cells").alias("cell")).groupBy("region", "cell").count()
    crowded = crowded.join(open_.select("region", F.col("home").alias("cell")).distinct(), ["region", "cell"])
    after = crowded.groupBy("region").agg(F.sum(F.col("count") * F.col("count")).alias("pairs"), F.collect_set("cell").alias("homes"))
    after = after.join(chunks, "region").select("region", "homes", (F.col("pairs") >= 0.7 * F.col("many") * F.col("many")).alias("whole"))
    parted = open_.join(after, "region").withColumn("cell", F.explode(F.when(F.col("whole"), F.array(F.lit(-1))).otherwise(F.array_intersect("cells", "homes"))))
    region = F.when(F.col("whole"), F.col("region")).otherwise(F.xxhash64("region", "cell", F.lit(turn)))
    placed = parted.select("node", region.alias("new"), "whole", "region").join(members, ["node", "region"]).select("node", F.col("new").alias("region"), "n", "whole")
    return measured.where("linked and node <> centre").select(F.col("node").alias("u"), F.col("centre").alias("v")), materialize(placed)


def by_rare_shingles(members: DataFrame, texts: DataFrame, size: int, similar: int) -> DataFrame:
    """Part each region of ``members`` into texts that rare shingles connect.

    In any common order of all shingles, the first ones of two linked sets hold a common
    shingle, when one more is looked at than may be missing in the other set. Fewer may be
    missing from the smaller set (``few``) than from the larger one (``first``). Rare
    shingles come first here, so few texts meet.
    """

    def spread(batch: pa.RecordBatch) -> dict:
        found = shingle_sets(batch.column(2), size)
        n = np.array([len(x) for x in found], np.int64)
        row = np.repeat(np.arange(len(n)), n)
        return {"region": batch.column(0).take(row), "node": batch.column(1).take(row), "first": (n - -(-similar * n // 100) + 1)[row], "few": (n - -(-2 * similar * n // (100 + similar)) + 1)[row], "shingle": signed(np.concatenate(found))}

    rows = per_batch(members.join(texts, "node").select("region", "node", "text"), "region long, node long, first long, few long, shingle long", spread)
    rows = materialize(rows.withColumn("member", F.xxhash64("region", "node")))
    common = rows.groupBy("region", "shingle").agg(F.count("*").alias("many")).where("many > 1")
    place = F.row_number().over(Window.partitionBy("member").orderBy(F.coalesce("many", F.lit(1)), "shingle"))
    rare = rows.join(common, ["region", "shingle"], "left").withColumn("place", place).where("place <= first")
    rare = materialize(rare.where("many > 1").select("region", "shingle", "member", (F.col("place") <= F.col("few")).alias("smaller")))
    lowest = rare.where("smaller").groupBy("region", "shingle").agg(F.min("member").alias("low"))
    parts = components(rare.join(lowest, ["region", "shingle"]).select(F.col("member").alias("u"), F.col("low").alias("v")))
    return members.withColumn("member", F.xxhash64("region", "node")).join(parts.withColumnRenamed("node", "member"), "member").select("node", F.col("component").alias("region"), "n")


def divide(members: DataFrame, docs: DataFrame, size: int, similar: int, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Divide regions with more than ``limit`` shingles until pivots no longer help.

    ``members``: node, doc_id, region and n. Returned are the members of all regions (node,
    region and n) and the links that were found on the way.
    """

    def by_size(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        large = rows.groupBy("region").agg(F.sum("n").alias("all")).where(F.col("all") > limit).select("region")
        return rows.join(large, "region", "left_anti"), rows.join(large, "region", "left_semi")

    ready, large = by_size(members)
    large = materialize(large)
    if large.isEmpty():
        return members.select("node", "region", "n"), None
    texts = materialize(large.select("node", "doc_id").join(docs, "doc_id").select("node", "text"))
    large, ready, links, whole, turn = large.select("node", "region", "n"), [ready.select("node", "region", "n")], [], [], 0
    while not large.isEmpty():
        found, placed = cells(large, texts, size, similar, limit, turn)
        small, large = by_size(placed)
        links.append(found)
        ready.append(small.drop("whole"))
        whole.append(large.where("whole").drop("whole"))
        large, turn = materialize(large.where("not whole").drop("whole").select("node", "region", "n")), turn + 1
    whole = materialize(reduce(DataFrame.unionByName, whole))
    if not whole.isEmpty():
        ready.append(by_rare_shingles(whole, texts, size, similar))
    return materialize(reduce(DataFrame.unionByName, ready)), reduce(DataFrame.union, links)


def tiles(members: DataFrame, limit: int) -> DataFrame:
    """Deal the members of large regions out, so that any two still meet in some tile.

    ``members``: node, region and n (shingles). Each region is cut into chunks by a hash;
    a tile holds two chunks, and a region of normal size is one tile.
    """
    weight = members.groupBy("region").agg(F.ceil(2 * F.sum("n") / limit).alias("chunks"))
    dealt = members.join(weight, "region").withColumn("chunks", F.when(F.col("chunks") <= 2, 1).otherwise(F.col("chunks")))
    own = F.pmod(F.xxhash64("node"), F.col("chunks"))
    other = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return other.select("node", "region", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))


def join(docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR, limit: int = TILE) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach. A null text, or one without a
    word, has no shingles and stands alone. Equal texts always link.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs, classes = docs.select("doc_id", "text"), size_classes(similar)

    def describe(batch: pa.RecordBatch) -> dict:
        found = shingle_sets(batch.column(1), size)
        node = pa.array(signed(np.array([identity(x) for x in found], np.uint64)), mask=np.array([not len(x) for x in found], bool))
        return {"doc_id": batch.column(0), "n": [len(x) for x in found], "node": node, "counts": [histogram(x).tobytes() for x in found]}

    def anchor(batch: pa.RecordBatch) -> dict:
        """Each distinct set of the batch once, so that mass copies send little."""
        distinct = {identity(x): x for x in shingle_sets(batch.column(0), size) if len(x)}
        made = [anchors(x, similar, classes) for x in distinct.values()]
        return {"anchor": signed(np.concatenate(made or [np.zeros(0, np.uint64)])), "node": signed(np.repeat(np.array(list(distinct), np.uint64), [len(x) for x in made]))}

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        counts = [np.frombuffer(x, np.int16) for x in table["counts"].to_pylist()]
        node = table["node"].to_numpy()
        u, v = close_pairs(table["group"].to_numpy(), table["n"].to_numpy(), counts, similar)
        return pa.table({"u": node[u], "v": node[v]})

    def connect(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        root = region_links(table["text"].combine_chunks(), size, similar)
        away = root != np.arange(len(root))
        return pa.table({"u": node[away], "v": node[root[away]]})

    sets = materialize(per_batch(docs, f"doc_id {kind}, n long, node long, counts binary", describe))
    one_each = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("counts").alias("counts"))

    block = Window.partitionBy("anchor")
    shared = per_batch(docs.select("text"), "anchor long, node long", anchor)
    shared = shared.withColumn("low", F.min("node").over(block)).withColumn("high", F.max("node").over(block)).where("low < high")
    # Near copies share many blocks, and often with the same others: one group is enough.
    shared = shared.withColumn("group", F.try_sum(F.shiftright(F.xxhash64("node"), 24)).over(block)).withColumn("many", F.count("*").over(block))
    shared = materialize(shared.select("group", "node", "low", "many").distinct())
    bins = F.pmod("group", F.lit(max(1, shared.count() // 50_000)))
    few = shared.where(F.col("many") <= CROWD).join(one_each, "node").select(bins.alias("bin"), "group", "node", "n", "counts")
    near = few.groupBy("bin").applyInArrow(compare, "u long, v long").union(shared.where(F.col("many") > CROWD).select("node", "low"))
    regions = components(near)
    members = materialize(regions.select("node", F.col("component").alias("region")).join(one_each.drop("counts"), "node"))
    texts = members.select("node", "doc_id").join(docs, "doc_id").select("node", "text")
    members, links = divide(members, docs, size, similar, limit)
    grouped = tiles(members, limit).join(texts, "node").select("region", "a", "b", "node", "text").groupBy("region", "a", "b")
    near = grouped.applyInArrow(connect, "u long, v long")
    linked = components(near.union(links) if links else near)

    placed = sets.join(linked, "node", "left").select("doc_id", "n", F.coalesce("component", "node").alias("group"))
    lowest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("low"))
    return placed.join(lowest, "group", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("low", "doc_id").alias("component_id"))
