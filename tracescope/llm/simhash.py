"""Near-duplicate texts by SimHash, searched with the pigeonring principle.

A text's fingerprint is the bitwise majority of its shingles' 64-bit hashes.
Two fingerprints are linked when they differ in at most ``max_distance`` bits.
To find the links, the 64 bits are cut into max_distance + 1 segments laid in a
ring.  If two fingerprints differ in at most that many bits, some segment
starts a chain whose first segment is equal and whose first k segments differ
in at most floor(k * max_distance / segments) bits for every k.  So the join
key is a segment and the next one (equal, or one bit apart, which flipping each
zero bit of one side covers), and each match must stay within the budgets of
the longer chains before the whole distance is compared.

Groups of near copies would give a pair for every two members.  Each bucket
therefore has a leader, the fingerprint of most texts: members close to it are
linked to it alone, and pairs whose ends are both reached through linked
leaders are left out.  That keeps every connection and few links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm.staging import documents, staged
from tracescope.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SLICE = 1 << 16  # shingles whose hashes are in memory at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: words between ASCII white space, A-Z lower-cased, as a signed 64-bit number.

    A text with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, _SLICE):
        part = words[start : min(start + _SLICE, total) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _segments(parts: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def links(counted: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values at most ``max_distance`` bits apart.

    ``counted`` has distinct fingerprints and the number ``n`` of texts with each.
    """
    spark = counted.sparkSession
    parts = max_distance + 1
    ring = _segments(parts)
    if parts == 1:
        return counted.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    mask = [((1 << width) - 1) << first for first, width in ring]
    keys = []
    for i, (first, width) in enumerate(ring):
        after, after_width = ring[(i + 1) % parts]
        head = f"(shiftrightunsigned(fingerprint, {first}) & {(1 << width) - 1})"
        next_one = f"(shiftrightunsigned(fingerprint, {after}) & {(1 << after_width) - 1})"
        keys.append(f"struct({i} AS start, shiftleft({head}, {after_width}) | {next_one} AS key, {after_width} AS free)")
    rows = counted.selectExpr("fingerprint", "n", f"explode(array({', '.join(keys)})) AS k").select("fingerprint", "n", "k.*")
    leaders = rows.groupBy("start", "key").agg(F.max(F.struct("n", "fingerprint"))["fingerprint"].alias("leader"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("leader"))) <= max_distance
    buckets = staged(
        rows.join(leaders, ["start", "key"]).select("start", "key", "free", "fingerprint", "leader", near.alias("near")), "fingerprint-segments"
    )
    stars = buckets.filter("near AND fingerprint <> leader").select(F.col("fingerprint").alias("a"), F.col("leader").alias("b"))

    # Each zero bit of the second segment set to one: with the key itself, all pairs one bit apart meet once.
    flips = F.expr("filter(transform(sequence(0, free - 1), i -> key | shiftleft(1L, i)), k -> k <> key)")
    probes = buckets.select(
        "start",
        F.explode(F.concat(F.array("key"), flips)).alias("key"),
        F.col("fingerprint").alias("b"),
        F.col("leader").alias("b_leader"),
        F.col("near").alias("b_near"),
    )
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(True)
    for length in range(3, parts):
        budget = length * max_distance // parts
        masks = [_signed(sum(mask[(i + j) % parts] for j in range(length))) for i in range(parts)]
        of_start = F.element_at(F.array(*[F.lit(m).cast("long") for m in masks]), F.col("start") + 1)
        chain = chain & (F.bit_count(differ.bitwiseAND(of_start)) <= budget)
    close_leaders = F.bit_count(F.col("a_leader").bitwiseXOR(F.col("b_leader"))) <= max_distance
    between_leaders = (F.col("a") == F.col("a_leader")) & (F.col("b") == F.col("b_leader"))
    reached = F.col("a_near") & F.col("b_near") & close_leaders & ~between_leaders
    pairs = (
        buckets.select("start", "key", F.col("fingerprint").alias("a"), F.col("leader").alias("a_leader"), F.col("near").alias("a_near"))
        .join(probes, ["start", "key"])
        .filter((F.col("a") != F.col("b")) & chain & (F.bit_count(differ) <= max_distance) & ~reached)
        .select("a", "b")
    )
    return staged(stars.union(pairs), "fingerprint-links")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hexadecimal digits), component_id, kept, row.

    Fingerprints up to ``max_distance`` bits apart are linked; component_id is the smallest id that links reach,
    the row's own included.  One row of each component is ``kept``: that with the smallest id, and of repeated rows
    the first.  ``row`` is monotonically_increasing_id over ``docs``.  NULL and empty texts have fingerprint 0 and
    are linked like any other; a NULL id is kept only where its whole component has none.  An empty table gives an
    empty result.
    """

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    marked = staged(
        docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col)).alias("fingerprint"), F.monotonically_increasing_id().alias("row")),
        "fingerprints",
    )
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "row")))
    counted = staged(
        marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), first.alias("first"), F.min("row").alias("any_row")), "distinct-fingerprints"
    )
    joined = connected_components(links(counted.select("fingerprint", "n"), max_distance))
    labelled = counted.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"), F.min("any_row").alias("any_row"))
    groups = staged(
        labelled.select("fingerprint", "component")
        .join(firsts, "component")
        .select("fingerprint", F.col("first.doc_id").alias("component_id"), F.coalesce("first.row", "any_row").alias("kept_row")),
        "fingerprint-groups",
    )
    return marked.join(groups, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("row") == F.col("kept_row")).alias("kept"),
        "row",
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_copies` keeps, with all their columns.

    ``docs`` is read twice and must give its rows in the same order, as a table in files does.
    """
    dropped = near_copies(docs, id_col, text_col).filter("NOT kept").select(F.col("row").alias("dropped"))
    numbered = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    return numbered.join(dropped, F.col("row") == F.col("dropped"), "left_anti").select("document.*")


def near_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return near_copies(documents(spark, root)).drop("row")
