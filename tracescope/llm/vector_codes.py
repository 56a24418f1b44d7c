"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

Codebooks are learned by Lloyd's rounds: assign every part to its nearest entry,
then move each entry to the mean of its parts.  Assigning goes down two trees at
once, one over the parts of many vectors and one over the entries.  The boxes of
two nodes bound the distances between all they hold, so entries that are too far
from a whole node of parts are dropped for all of them.  A node with one entry
left is assigned as a whole, and its sum is known from running totals.  Only in
leaves with several entries left is each part compared, in whole numbers.

Every task sends one sum and count for each entry, so what is gathered is as
large as the codebooks, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm.staging import staged
from tracescope.llm.vectors import matrix, scaled, usable

PARTS = 16
ENTRIES = 64
ROUNDS = 2
FANOUT = 4
LEAF_PARTS = 16


class BoxTree:
    """Points in an order that keeps neighbours together; a node is a run of them with its bounding box.

    ``boxes`` has the lowest and highest corner of each node, level by level from the leaves up.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        low, high = points.min(axis=0), points.max(axis=0)
        bits = max(1, min(16, 62 // points.shape[1]))
        cells = ((points - low) / np.maximum(high - low, 1) * ((1 << bits) - 1)).astype(np.int64)
        # The bits of all coordinates in turn, the highest first.
        code = np.zeros(len(points), np.int64)
        for bit in range(bits - 1, -1, -1):
            for column in cells.T[: 62 // bits]:
                code = code << 1 | column >> bit & 1
        self.order = np.argsort(code, kind="stable")
        self.points, self.leaf = points[self.order], leaf
        self.boxes = [self._grouped(self.points, self.points, leaf)]
        while len(self.boxes[-1][0]) > 1:
            self.boxes.append(self._grouped(*self.boxes[-1], FANOUT))

    @staticmethod
    def _grouped(low: np.ndarray, high: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.arange(0, len(low), size)
        return np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)

    def run(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place of each node's points in the order, and the place after the last."""
        size = self.leaf * FANOUT**level
        return nodes * size, np.minimum((nodes + 1) * size, len(self.points))

    def below(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The children of nodes, and for each the place of its parent in ``nodes``."""
        children = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        there = children < len(self.boxes[level - 1][0])
        return children[there], np.repeat(np.arange(len(nodes)), FANOUT)[there]


def nearest(parts: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray]:
    """(runs, singles): runs of parts (start, stop, entry) that share their nearest entry, and single parts (place, entry).

    Places are those in the parts' order; of equally near entries the one with the lowest number counts.
    """
    up, across = len(parts.boxes) - 1, len(entries.boxes) - 1
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    runs = []
    while len(node):
        (low, high), (entry_low, entry_high) = ((b[0][n], b[1][n]) for b, n in ((parts.boxes[up], node), (entries.boxes[across], entry)))
        apart = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(entry_high - low, high - entry_low)
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        counts = np.diff(np.append(first, len(node)))
        # No part of the node is farther than this from its nearest entry.
        bound = np.repeat(np.minimum.reduceat((reach * reach).sum(axis=1), first), counts)
        near = (apart * apart).sum(axis=1) <= bound
        node, entry = node[near], entry[near]
        if across == 0:
            alone = np.append(True, node[1:] != node[:-1]) & np.append(node[1:] != node[:-1], True)
            start, stop = parts.run(up, node[alone])
            runs.append(np.stack([start, stop, entries.order[entry[alone]]], axis=1))
            node, entry = node[~alone], entry[~alone]
            if up == 0:
                break
        if across:
            entry, parent = entries.below(across, entry)
            node, across = node[parent], across - 1
        if up:
            node, parent = parts.below(up, node)
            entry, up = entry[parent], up - 1
            by_node = np.argsort(node, kind="stable")
            node, entry = node[by_node], entry[by_node]
    runs = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
    if not len(node):
        return runs, np.zeros((0, 2), np.int64)
    place = np.minimum(node[:, None] * parts.leaf + np.arange(parts.leaf), len(parts.points) - 1)
    gap = parts.points[place] - entries.points[entry][:, None, :]
    distance, number = (gap * gap).sum(axis=2), entries.order[entry][:, None]
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    least = np.repeat(np.minimum.reduceat(distance, first), np.diff(np.append(first, len(node))), axis=0)
    best = np.minimum.reduceat(np.where(distance == least, number, len(entries.points)), first)
    singles = np.stack([place[first].ravel(), best.ravel()], axis=1)
    return runs, singles[np.append(True, singles[1:, 0] != singles[:-1, 0])]


def codes(vectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The number of the nearest entry for each part of each vector."""
    found = np.empty((len(vectors), len(codebooks)), np.int64)
    for i, (part, book) in enumerate(zip(np.split(vectors, len(codebooks), axis=1), codebooks)):
        parts = BoxTree(part, LEAF_PARTS)
        runs, singles = nearest(parts, BoxTree(book, 1))
        at_place = np.empty(len(part), np.int64)
        for start, stop, entry in runs.tolist():
            at_place[start:stop] = entry
        at_place[singles[:, 0]] = singles[:, 1]
        found[parts.order, i] = at_place
    return found


def sums(vectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """For each codebook and entry, the sum of the parts nearest to it, and last their number."""
    books, entries, width = codebooks.shape
    total = np.zeros((books, entries, width + 1), np.int64)
    for i, (part, book) in enumerate(zip(np.split(vectors, books, axis=1), codebooks)):
        parts = BoxTree(part, LEAF_PARTS)
        runs, singles = nearest(parts, BoxTree(book, 1))
        counted = np.append(parts.points, np.ones((len(part), 1), np.int64), axis=1)
        until = np.append(np.zeros((1, width + 1), np.int64), np.cumsum(counted, axis=0), axis=0)
        np.add.at(total[i], runs[:, 2], until[runs[:, 1]] - until[runs[:, 0]])
        np.add.at(total[i], singles[:, 1], counted[singles[:, 0]])
    return total


def learned_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts x entries x width) for ``vectors`` (id, vector of whole numbers).

    They start as the parts of the vectors with the ``entries`` smallest ids, or of all if there are fewer.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts) * parts
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    start = np.zeros((len(first), width), np.int64)
    for row, r in zip(start, first):
        row[: len(r["vector"])] = r["vector"]
    codebooks = np.stack(np.split(start, parts, axis=1))
    if not codebooks.size:
        return codebooks

    for _ in range(rounds):

        def summed(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    total += sums(matrix(batch["vector"], width), codebooks)
            used = np.flatnonzero(total[:, :, -1].ravel())
            of_entry = total.reshape(-1, total.shape[2])[used]
            place = np.tile(np.arange(total.shape[2]), len(used))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, total.shape[2])), pa.array(place), pa.array(of_entry.ravel())], names=["entry", "place", "total"])

        totals = vectors.select("vector").mapInArrow(summed, "entry long, place long, total long").groupBy("entry", "place").agg(F.sum("total").alias("total"))
        flat = codebooks.reshape(-1, codebooks.shape[2]).copy()
        found = {(r["entry"], r["place"]): r["total"] for r in totals.collect()}
        for (entry, place), total in found.items():
            if place < flat.shape[1]:
                flat[entry, place] = total // found[entry, flat.shape[1]]
        codebooks = flat.reshape(codebooks.shape)
    return codebooks


def compressed(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """The rows with a usable vector as row (the whole row), code (two hexadecimal digits a part) and error; and the codebooks.

    Vectors are scaled to whole numbers; ``error`` is the squared distance from the vector to its code's entries.  Rows whose
    vector is NULL or has a NULL, infinite or undefined component are left out.  Shorter vectors count as ending in zeros.
    Repeated rows get equal codes and all count; rows without an id come last in the choice of the first entries.  At most
    256 entries fit the code.  An empty table gives an empty result and codebooks without entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    vectors = staged(rows.filter(usable(vector_col)).select(F.struct("*").alias("row"), F.col(id_col).alias("id"), scaled(vector_col).alias("vector")), "vectors")
    codebooks = learned_codebooks(vectors.select("id", "vector"), parts, entries, rounds)
    width = codebooks.shape[0] * codebooks.shape[2]

    @F.arrow_udf("struct<code: string, error: bigint>")
    def encoded(batch: pa.Array) -> pa.Array:
        vectors = matrix(batch, width)
        if not codebooks.size:
            found, gap = np.zeros((len(vectors), parts), np.int64), vectors
        else:
            found = codes(vectors, codebooks)
            gap = vectors - codebooks[np.arange(parts), found].reshape(len(vectors), width)
        texts = [bytes(row).hex() for row in found.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array((gap * gap).sum(axis=1), pa.int64())], names=["code", "error"])

    return vectors.select("row", encoded("vector").alias("done")).select("row", "done.code", "done.error"), codebooks


def vector_codes_query(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code with its error, the error of all embeddings of its label, and a digest of the codebooks."""
    found, codebooks = compressed(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded = staged(found.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
