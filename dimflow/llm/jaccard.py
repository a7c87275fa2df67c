"""Exact similarity join of texts by the Jaccard similarity of their word shingles.

Two texts are linked when their sets of distinct five-word shingles have a Jaccard similarity
of at least the threshold.  The join returns each document's component under these links.

1. Texts with equal shingle sets form a class, and only classes are compared.
2. A text can have a link only if most of its shingles occur in other classes too.  One
   exchange of all shingles, packed into arrays, finds those; most texts leave here.
3. The rest fall into clusters that share rare shingles (the prefix filter), so that a link
   never leaves a cluster.
4. Within a cluster a signature tree finds the links.  Its leaves are texts as bitmaps, one bit
   for each shingle that two texts share; a node holds the OR of its leaves and the range of
   their sizes.  Two nodes are compared further only if the bits that they share allow for the
   overlap that their sizes call for.  Large clusters are cut into tiles, and each pair of
   tiles is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.components import components
from dimflow.llm.hashing import distinct, mix, shingle_sets
from dimflow.llm.storage import written

THRESHOLD_PERCENT = 75
#: Shingles that one task compares at a time: of a bucket in the exchange, of a tile in a tree.
BUCKET_SHINGLES = 1 << 20
TILE_SHINGLES = 1 << 18
#: Shingles that a task packs before it sends them off.
PACK_SHINGLES = 1 << 19
FANOUT = 8
#: Bitmap words compared in one step of a tree's traversal.
STEP_WORDS = 1 << 21

_PACKED = "route int, resolved boolean, bucket int, classes binary, sizes binary, counts binary, shingles binary"
_WIDE_SHINGLES = "part int, classes binary, sizes binary, counts binary, shingles binary"


def _class_id(shingles: np.ndarray) -> int:
    """The same for equal sets, and (but for a hash collision) for no others; 0 if empty."""
    if not len(shingles):
        return 0
    total = np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5)), keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_shingles and class_id (equal for equal shingle sets, 0 without shingles)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _class_id(s)) for s in shingle_sets(batch.column(1))]
            sizes, classes = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())],
                ["doc_id", "n_shingles", "class_id"],
            )

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(scan, "doc_id long, n_shingles long, class_id long")


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The numbers in as few bytes each as the largest needs; _widen finds out how many."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _widen(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // max(count, 1) or 1}")


def _pack(owner: np.ndarray, shingles: np.ndarray, classes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Shingles with their classes' places, as arrays that name each class once a run."""
    order = np.argsort(owner, kind="stable")
    runs, counts = np.unique(owner, return_counts=True)
    return [x.tobytes() for x in (classes[runs], _narrow(sizes[runs]), _narrow(counts), shingles[order])]


def _unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class, size and shingle for each packed shingle of the table's rows."""
    classes, shingles = (
        np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (("classes", np.int64), ("shingles", kind))
    )
    runs = [len(c) // 8 for c in table["classes"].to_pylist()]
    sizes, counts = (
        np.concatenate([_widen(x, n) for x, n in zip(table[c].to_pylist(), runs, strict=True)]).astype(np.int32)
        for c in ("sizes", "counts")
    )
    return np.repeat(classes, counts), np.repeat(sizes, counts), shingles


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: the first place of each group, and each key's group."""
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    return np.flatnonzero(new), np.cumsum(new) - 1


def _packer(bits: int):
    """Packs texts' shingles by bucket, the first bits of their hashes.

    Where a pack itself shows that several classes have a shingle, two of them witness that in
    the shingle's bucket, and the others are marked as resolved and dealt out evenly.  A bucket
    so gets two rows a pack at most for a shingle that a third of all texts have.
    """
    cut = np.uint64(32 - bits)

    def rows(sets: dict[int, np.ndarray]) -> Iterator[tuple]:
        classes = np.array(list(sets), np.int64)
        sizes = np.array([len(s) for s in sets.values()], np.int32)
        shingles = np.concatenate(list(sets.values())) >> cut
        owner = np.repeat(np.arange(len(classes)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        first, group = _groups(shingles)
        extra = np.arange(len(shingles)) - first[group] >= 2
        bucket = (shingles >> np.uint64(32)).astype(np.int64)
        low = shingles.astype(np.uint32)
        for resolved in (False, True):
            chosen = np.flatnonzero(extra == resolved)
            edges = np.searchsorted(bucket[chosen], np.arange((1 << bits) + 1))
            for b in np.flatnonzero(np.diff(edges)):
                own = chosen[edges[b] : edges[b + 1]]
                route = (1 << bits) + int(classes[owner[own[0]]] % (1 << bits)) if resolved else int(b)
                yield (route, resolved, int(b), *_pack(owner[own], low[own], classes, sizes))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("route", pa.int32()), ("resolved", pa.bool_()), ("bucket", pa.int32())]
            + [(c, pa.binary()) for c in ("classes", "sizes", "counts", "shingles")]
        )
        pending: dict[int, np.ndarray] = {}
        held = 0

        def flush() -> pa.RecordBatch:
            columns = zip(*rows(pending), strict=True)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                if len(shingles) and (key := _class_id(shingles)) not in pending:
                    pending[key] = shingles
                    held += len(shingles)
                    if held >= PACK_SHINGLES:
                        yield flush()
                        pending, held = {}, 0
        if pending:
            yield flush()

    return scan


def _shared_only(parts: int):
    """Of a bucket's shingles keeps those of several classes, packed by part of the classes."""

    def resolve(table: pa.Table) -> pa.Table:
        out = []
        for resolved in (False, True):
            rows = table.filter(pa.compute.equal(table["resolved"], resolved))
            if not rows.num_rows:
                continue
            classes, sizes, low = _unpack(rows, np.uint32)
            lengths = [len(x) // 4 for x in rows["shingles"].to_pylist()]
            shingles = low + (np.repeat(rows["bucket"].to_numpy().astype(np.uint64), lengths) << np.uint64(32))
            if not resolved:
                order = np.argsort(low, kind="stable")
                classes, sizes, shingles = classes[order], sizes[order], shingles[order]
                first, group = _groups(shingles)
                several = np.minimum.reduceat(classes, first) != np.maximum.reduceat(classes, first)
                keep = several[group]
                classes, sizes, shingles = classes[keep], sizes[keep], shingles[keep]
            part = classes % parts
            order = np.lexsort((classes, part))
            classes, sizes, shingles, part = classes[order], sizes[order], shingles[order], part[order]
            edges = np.searchsorted(part, np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(edges)):
                own = slice(edges[p], edges[p + 1])
                first, group = _groups(classes[own])
                out.append((int(p), *_pack(group, shingles[own], classes[own][first], sizes[own][first])))
        columns = list(zip(*out, strict=True)) or [()] * 5
        names = ["part", "classes", "sizes", "counts", "shingles"]
        kinds = [pa.int32()] + [pa.binary()] * 4
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return resolve


def _candidates(threshold: int):
    """Of a part's classes keeps those with enough shared shingles for a link."""

    def gather(table: pa.Table) -> pa.Table:
        classes, sizes, shingles = _unpack(table, np.uint64)
        order = np.lexsort((shingles, classes))
        classes, sizes, shingles = classes[order], sizes[order], shingles[order]
        fresh = np.concatenate(([True], (classes[1:] != classes[:-1]) | (shingles[1:] != shingles[:-1])))
        classes, sizes, shingles = classes[fresh], sizes[fresh], shingles[fresh]
        first, _ = _groups(classes)
        ends = np.append(first[1:], len(classes))
        enough = 100 * (ends - first) >= threshold * sizes[first].astype(np.int64)
        kept = [shingles[a:b].view(np.int64) for a, b in zip(first[enough], ends[enough], strict=True)]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in kept]))).astype(np.int32)
        flat = np.concatenate(kept) if kept else np.zeros(0, np.int64)
        return pa.table(
            [classes[first[enough]], sizes[first[enough]], pa.ListArray.from_arrays(offsets, flat)],
            ["class_id", "n_shingles", "shared"],
        )

    return gather


def candidate_classes(docs: DataFrame, total_shingles: int, threshold: int, text_column: str = "text") -> DataFrame:
    """class_id, n_shingles and the shared shingles of each class that may have a link."""
    bits = min(24, max(6, math.ceil(math.log2(total_shingles / BUCKET_SHINGLES + 1))))
    return (
        docs.select(F.col(text_column).cast("string"))
        .mapInArrow(_packer(bits), _PACKED)
        .groupBy("route")
        .applyInArrow(_shared_only(1 << bits), _WIDE_SHINGLES)
        .groupBy("part")
        .applyInArrow(_candidates(threshold), "class_id long, n_shingles int, shared array<long>")
    )


def _clusters(candidates: DataFrame, threshold: int) -> DataFrame:
    """class_id and cluster of the candidates, so that linked classes share a cluster.

    Linked classes share at least one of each other's rarest shingles, as many as are left
    when the overlap that a link needs is taken from all.
    """
    shingles = candidates.select("class_id", "n_shingles", F.explode("shared").alias("shingle"))
    frequency = shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    needed = F.ceil(F.col("n_shingles") * threshold / 100)
    rarest = (
        shingles.join(frequency, "shingle")
        .groupBy("class_id", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("ordered"))
        .select("class_id", F.slice("ordered", 1, (F.size("ordered") - needed + 1).cast("int")).alias("rarest"))
        .select("class_id", F.explode("rarest.shingle").alias("shingle"))
    )
    rarest = written(rarest, "rarest")
    hubs = rarest.groupBy("shingle").agg(F.min("class_id").alias("hub"))
    edges = rarest.join(hubs, "shingle").where("class_id != hub").select("class_id", "hub").distinct()
    return components(edges).select(F.col("node").alias("class_id"), F.col("component").alias("cluster"))


def _least_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the pairs (a, b) are joined; a label is the place of its least member."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for side in (a, b):
            np.minimum.at(new, labels[side], low)
            np.minimum.at(new, side, low)
        while (new != (jumped := new[new])).any():
            new = jumped
        if (new == labels).all():
            return labels
        labels = new


class SignatureTree:
    """Bitmaps of sets, joined by OR level by level, with the least and largest size below."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.levels = [(bits, sizes, sizes)]
        while len(bits) > 1:
            starts = np.arange(0, len(bits), FANOUT)
            least, most = self.levels[-1][1:]
            bits = np.bitwise_or.reduceat(bits, starts)
            self.levels.append((bits, np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))

    def at(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.levels[min(level, len(self.levels) - 1)]


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words for each set, one bit for each element that two sets share."""
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    used = count[column] > 1
    owner, column = owner[used], place[column[used]]
    bits = np.zeros((len(sets), (place[-1] + 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (owner, column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    return bits


def linked_labels(sets: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, threshold: int) -> np.ndarray:
    """Component labels of sets under the links between side 0 and side 1, or all if one side.

    Sets already known to be in one component are not compared again.
    """
    bits = _bitmaps(sets)
    # Near copies lie next to each other when sets are sorted by their least scrambled elements.
    keys = np.array([np.sort(mix(s.view(np.uint64)))[[0, len(s) // 8]] for s in sets])
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    sides = [order[side[order] == k] for k in np.unique(side)]
    trees = [SignatureTree(bits[s], sizes[s]) for s in sides]
    one, two, first, second = trees[0], trees[-1], sides[0], sides[-1]
    labels = np.arange(len(sets))
    step = max(1, STEP_WORDS // bits.shape[1])
    top = max(len(one.levels), len(two.levels)) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > step:
            stack += [(level, a[:step], b[:step]), (level, a[step:], b[step:])][::-1]
            continue
        if level == 0:
            open_ = labels[first[a]] != labels[second[b]]
            a, b = a[open_], b[open_]
        (bits_a, least_a, most_a), (bits_b, least_b, most_b) = one.at(level), two.at(level)
        overlap = np.bitwise_count(bits_a[a] & bits_b[b]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(overlap, np.minimum(most_a[a], most_b[b]))
        # A union is never smaller than the larger set, nor than both sets less their overlap.
        union = np.maximum(np.maximum(least_a[a], least_b[b]), least_a[a] + least_b[b] - overlap)
        near = 100 * overlap >= threshold * union
        a, b = a[near], b[near]
        if not len(a):
            continue
        if level == 0:
            labels = _least_labels(labels, first[a], second[b])
            continue
        for tree_pair in (0, 1):
            tree, here = (one, a) if tree_pair == 0 else (two, b)
            if level < len(tree.levels):
                below = len(tree.levels[level - 1][0])
                children = here[:, None] * FANOUT + np.arange(FANOUT)
                real = children < below
                a, b = np.repeat(a, real.sum(1)), np.repeat(b, real.sum(1))
                if tree_pair == 0:
                    a = children[real]
                else:
                    b = children[real]
        if len(trees) == 1:
            a, b = a[a <= b], b[a <= b]
            if level == 1:
                a, b = a[a < b], b[a < b]
        stack.append((level - 1, a, b))
    return labels


def _tile_links(threshold: int):
    def join(table: pa.Table) -> pa.Table:
        classes = table["class_id"].to_numpy()
        shared = table["shared"].combine_chunks()
        sets = [s.values.to_numpy() for s in shared]
        tile = table["tile"].to_numpy()
        side = (tile != table["tile_a"].to_numpy()).astype(int)
        labels = linked_labels(sets, table["n_shingles"].to_numpy().astype(np.int64), side, threshold)
        moved = labels != np.arange(len(labels))
        return pa.table([classes[moved], classes[labels[moved]]], ["class_id", "linked"])

    return join


def class_components(candidates: DataFrame, threshold: int = THRESHOLD_PERCENT) -> DataFrame:
    """node and component (class ids) of the classes that have a link."""
    clusters = _clusters(candidates, threshold)
    members = candidates.join(clusters, "class_id")
    tiles = members.groupBy("cluster").agg(
        F.ceil(F.sum(F.size("shared")) / TILE_SHINGLES).cast("int").alias("tiles")
    )
    members = members.join(tiles, "cluster").withColumn("tile", F.expr("cast(pmod(xxhash64(class_id), tiles) as int)"))
    pairs = members.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        "cluster", "class_id", "n_shingles", "shared", "tile",
        F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"),
    )
    # The rows lie by cluster already, which would do for the grouping and leave a cluster to one task.
    links = pairs.repartition("cluster", "tile_a", "tile_b").groupBy("cluster", "tile_a", "tile_b").applyInArrow(
        _tile_links(threshold), "class_id long, linked long"
    )
    return components(links)


def shingle_components(
    docs: DataFrame, threshold: int = THRESHOLD_PERCENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, one row for each input row.

    component_id is the smallest doc_id that links reach.  A null or blank text has no
    shingles, no links, and its own id as its component.  Rows with equal texts are linked,
    rows that repeat a doc_id stay separate rows, and other columns are ignored.
    """
    members = written(shingle_classes(docs, id_column, text_column), "members")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = written(candidate_classes(docs, total, threshold, text_column), "candidates")
    linked = class_components(candidates, threshold)
    # Equal texts meet in the class's smallest id first, so a class of any size costs one row.
    least = members.where("n_shingles > 0").groupBy("class_id").agg(F.min("doc_id").alias("least"))
    least = least.join(linked.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id")
    )
    least = written(least, "classes")
    roots = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(roots, "component").select("class_id", "component_id")
    return members.join(named, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_components(spark, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table: doc_id, n_shingles, component_id."""
    return shingle_components(spark.read.parquet(f"{folder}/documents.parquet"))
