"""Lines that repeat across documents, exactly or with a few edits.

An edit may not change a number, since a bill or log line with another number says
something else.  So lines only meet others with the same numbers.

Near-equal lines are found by a segment-partition join.  A line is cut into
``max_edits`` + 1 segments; if another line lies within that many edits, it
holds one of them unchanged, close to its place.  Every line therefore gets a
key for each of its own segments and for each substring that could be a segment
of a line of its length or up to ``max_edits`` shorter.  Lines that share a key
are candidates, and a banded bit-parallel edit distance decides.

In a bucket of lines with one key, every line is first compared with one of
them; only those that are farther from it are compared with the rest, so a
family of near-equal lines costs one comparison a line.  Of the rest, only lines
whose character pairs are nearly the same are compared in full.  Only hashes are
shuffled; texts are fetched for candidates alone.

Which lines a document loses is sent to the documents as one bit a line, in a
table small enough to be broadcast, so that their texts stay where they are.
Only documents that do not fit it are shuffled: those that lose a line after the
first 64, and in a very large corpus the share above the table's fixed size.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.llm.exact_dedup import possibly_among
from tracescope.llm.staging import documents, staged
from tracescope.operators.components import connected_components

MAX_EDITS = 2
MIN_CHARS = 20  # in shorter lines, a few edits can make another meaning
HAS_WORD = r"[\p{L}\p{N}]"
_NUMBER = re.compile(r"\d+")
_SEEN_LINES = 250_000
_ROWS = 200_000  # of one Arrow batch
_ALL_BITS = (1 << 64) - 1
_MARKED_LINES = 64  # of a document, one bit each
_BLOCK_ROWS = 64  # neighbouring documents whose bits are sent together
MOST_BLOCKS = 100_000  # of about 550 bytes


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """(start, end) of the segments of a line, the longer ones last."""
    base, longer = divmod(length, parts)
    ends = np.cumsum([base + (i >= parts - longer) for i in range(parts)]).tolist()
    return list(zip([0, *ends], ends))


@functools.lru_cache(maxsize=20_000)
def key_slices(length: int, max_edits: int) -> list[tuple[int, int, int]]:
    """(seed, start, end) of all substrings of a line to be hashed; the seed tells the segment and the length of its line."""
    parts, slices = max_edits + 1, set()
    for shorter in range(min(max_edits, length - parts) + 1):
        other = length - shorter
        for i, (start, end) in enumerate(segments(other, parts)):
            # i segments before this one and parts - 1 - i after it share the edits.
            after = parts - 1 - i
            low = max(0, start - i, start + shorter - after)
            high = min(length - (end - start), start + i, start + shorter + after)
            slices |= {(other * parts + i, at, at + end - start) for at in range(low, high + 1)}
    return sorted(slices)


def _common_prefix(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two strings is at most ``most``.

    Bit k of the mask for e edits says that the prefixes of a and b whose lengths differ by k - most are within e edits.
    """
    if abs(len(a) - len(b)) > most:
        return False
    start = _common_prefix(a, b)
    a, b = a[start:], b[start:]
    band = (1 << (2 * most + 1)) - 1
    reach = [((1 << (e + 1)) - 1) << most & band for e in range(most + 1)]
    for i, c in enumerate(a):
        same = 0
        for j in range(max(0, i - most), min(len(b), i + most + 1)):
            if b[j] == c:
                same |= 1 << (j - i + most)
        before, reach = reach, []
        for e in range(most + 1):
            now = before[e] & same
            if e:
                now |= before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1 & band
            reach.append(now)
        if not reach[-1]:
            return False
    return bool(reach[-1] >> (len(b) - len(a) + most) & 1)


def same_numbers(a: str, b: str) -> bool:
    return _NUMBER.findall(a) == _NUMBER.findall(b)


def signature(text: str) -> tuple[int, int]:
    """Two sets of 64 bits: whether an odd number of the text's characters, and of its neighbouring pairs, has a hash value.

    An edit takes away or adds at most two characters and four pairs, so it changes at most two and four bits.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
    counts = [np.bincount((c * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(58)).astype(np.int64), minlength=64) for c in (codes, pairs)]
    return tuple(int(np.packbits(c & 1).view(np.int64)[0]) for c in counts)


def _keys(max_edits: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        keys, lines, counts = [], [], []
        for batch in batches:
            for line, chars in zip(batch["line"].to_pylist(), batch["chars"]):
                if line in seen:
                    continue
                if len(seen) >= _SEEN_LINES:
                    seen.clear()
                seen.add(line)
                text = chars.as_py()
                data = text.encode("utf-32-le", "surrogatepass")
                numbers = xxhash.xxh64_intdigest(" ".join(_NUMBER.findall(text)))
                found = [xxhash.xxh64_intdigest(data[4 * start : 4 * end], numbers + seed & _ALL_BITS) for seed, start, end in key_slices(len(text), max_edits)]
                keys += found
                lines.append(line)
                counts.append(len(found))
                if len(keys) >= _ROWS:
                    yield _arrow(keys, lines, counts)
                    keys, lines, counts = [], [], []
        if keys:
            yield _arrow(keys, lines, counts)

    return task


def _arrow(keys: list[int], lines: list[int], counts: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(np.repeat(np.array(lines, np.int64), counts))], names=["key", "line"]
    )


def _close(max_edits: int):
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([same_numbers(x, y) and within(x, y, max_edits) for x, y in zip(a, b)], dtype=bool)

    return close


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that connect all different lines within ``max_edits`` edits, and the texts (line, chars) of all that they name.

    ``lines`` has each line's hash ``line`` and its text ``chars``; repeats are allowed.
    """
    close = _close(max_edits)

    @F.pandas_udf("one long, two long")
    def signatures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([signature(t) for t in texts], columns=["one", "two"], dtype="int64")

    by_key = Window.partitionBy("key").orderBy("line")
    members = staged(
        lines.mapInArrow(_keys(max_edits), "key long, line long")
        .withColumn("leader", F.first("line").over(by_key))
        .withColumn("previous", F.lag("line").over(by_key))
        .filter("line <> leader AND line <> previous")
        .select("key", "line", "leader"),
        "line-buckets",
    )
    wanted = staged(members.select("line").union(members.select("leader")).distinct(), "candidate-lines")
    texts = staged(
        possibly_among(lines, "line", wanted)
        .filter("among")
        .join(wanted, "line", "left_semi")
        .groupBy("line")
        .agg(F.min("chars").alias("chars"))
        .withColumn("signature", signatures("chars")),
        "candidate-texts",
    )

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        a, b = (texts.select(F.col("line").alias(x), F.col("chars").alias(f"{x}_chars")) for x in "ab")
        return staged(pairs.distinct().join(a, "a").join(b, "b").filter(close("a_chars", "b_chars")).select("a", "b"), name)

    to_leader = verified(members.select(F.col("line").alias("a"), F.col("leader").alias("b")), "leader-links")
    signed = texts.select("line", "signature")
    marked = members.join(to_leader, (F.col("line") == F.col("a")) & (F.col("leader") == F.col("b")), "left")
    bucket = staged(marked.join(signed, "line").select("key", "line", "signature", F.col("a").isNull().alias("far")), "signed-buckets")
    one = bucket.filter("far").select("key", F.col("line").alias("a"), F.col("signature").alias("a_signature"))
    other = bucket.select("key", F.col("line").alias("b"), F.col("signature").alias("b_signature"), "far")

    def alike(part: str, bits: int) -> Column:
        return F.bit_count(F.col("a_signature")[part].bitwiseXOR(F.col("b_signature")[part])) <= bits * max_edits

    # Two lines that are both far from the leader meet once.
    once = (F.col("a") < F.col("b")) | ~F.col("far") & (F.col("a") != F.col("b"))
    others = one.join(other, "key").filter(once & alike("one", 2) & alike("two", 4))
    links = to_leader.union(verified(others.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "other-links"))
    return links, texts.select("line", "chars")


def _near_earlier_ones(members: DataFrame, max_edits: int) -> DataFrame:
    """Lines to drop: each is near an earlier line of its class that stays.

    ``members`` has line, component, first (its place) and chars.  A chain of near lines can lead far from its start, so
    each round keeps the first line of every class, drops those near it and leaves the others to the next round.
    """
    dropped = members.select("line").limit(0)
    while True:
        leaders = members.groupBy("component").agg(F.min(F.struct("first", "line", "chars")).alias("leader"))
        others = members.join(leaders, "component").filter(F.col("line") != F.col("leader.line"))
        compared = staged(others.select("line", "component", "first", "chars", _close(max_edits)("chars", "leader.chars").alias("near")), "compared-lines")
        if compared.isEmpty():
            return dropped
        dropped = dropped.union(compared.filter("near").select("line"))
        members = compared.filter("NOT near").drop("near")


def _marked(changed: DataFrame, most_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Places of lines to drop (row, dropped) as bits, (block, marks) with a number for each row of the block, and the rows left over."""
    blocked = changed.withColumn("block", F.expr(f"row div {_BLOCK_ROWS}"))
    few = F.array_max("dropped") < _MARKED_LINES
    blocks = blocked.filter(few).select("block").distinct().count()
    fits = few & (F.pmod(F.xxhash64("block"), F.lit(max(1, blocks))) < most_blocks)
    mark = F.expr("aggregate(dropped, 0L, (mark, place) -> mark | shiftleft(1L, place))")
    by_place = F.map_from_entries(F.collect_list(F.struct(F.expr(f"int(row % {_BLOCK_ROWS})"), mark)))
    marks = blocked.filter(fits).groupBy("block").agg(by_place.alias("by_place"))
    every = F.expr(f"transform(sequence(0, {_BLOCK_ROWS - 1}), i -> coalesce(by_place[i], 0L))")
    return staged(marks.select("block", every.alias("marks")), "line-marks"), blocked.filter(~fits).drop("block")


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, most_blocks: int = MOST_BLOCKS
) -> DataFrame:
    """One row per input row: document (the whole row), text without its repeated lines, and n_dropped.

    Lines end at line feeds.  In the order of ids (NULL first), rows and places, a line goes if it equals an earlier one, of
    the same text or another, or is within ``max_edits`` edits of an earlier one that stays.  Lines under ``min_chars``
    characters are only matched exactly, and those of them without a letter or digit, such as blank lines and brackets,
    always stay.  A text may become empty; a NULL text stays NULL.  Repeated rows are documents of their own, so the
    later one loses its lines.  An empty table gives an empty result.  ``docs`` is read several times and
    must give its rows in the same order, as a table in files does.
    """
    row = F.monotonically_increasing_id().alias("row")
    numbered = docs.select(F.struct("*").alias("document"), row)
    split = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row).select(
        "doc_id", "row", F.posexplode(F.split("text", "\n")).alias("place", "chars")
    )
    long_enough = F.length("chars") >= max(min_chars, max_edits + 1)
    hashed = F.xxhash64("chars")
    matched = F.when(long_enough | F.col("chars").rlike(HAS_WORD), hashed)
    lines = staged(split.select("doc_id", "row", "place", matched.alias("line"), F.hash("chars").alias("check")), "lines")
    links, texts = near_lines(split.filter(long_enough).select(hashed.alias("line"), "chars"), max_edits)
    classes = staged(connected_components(links).withColumnRenamed("node", "line"), "line-classes")

    # Equal lines are told apart from others with the same hash by a second one.
    distinct = lines.filter("line IS NOT NULL").groupBy("line", "check").agg(
        F.min(F.struct("doc_id", "row", "place")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    # Most lines stand once and have no near-equal ones: they need no more work.
    repeated = staged(distinct.join(classes, "line", "left").filter("n > 1 OR component IS NOT NULL").drop("n"), "repeated-lines")
    dropped = _near_earlier_ones(repeated.filter("component IS NOT NULL").drop("check").join(texts, "line"), max_edits).withColumn("near", F.lit(True))
    first = F.when(F.col("near").isNull(), F.col("first"))
    firsts = repeated.join(dropped.distinct(), "line", "left").select("line", "check", first["row"].alias("first_row"), first["place"].alias("first_place"))
    changed = staged(
        possibly_among(lines, "line", repeated)
        .filter("among")
        .join(firsts, ["line", "check"])
        .filter("first_row IS NULL OR row <> first_row OR place <> first_place")
        .groupBy("row")
        .agg(F.collect_list("place").alias("dropped")),
        "changed-documents",
    )

    text = F.col("document")[text_col]
    marks, unmarked = _marked(changed, most_blocks)
    sent = numbered.withColumn("block", F.expr(f"row div {_BLOCK_ROWS}")).join(F.broadcast(marks), "block", "left")
    mark = F.expr(f"coalesce(get(marks, int(row % {_BLOCK_ROWS})), 0L) AS mark")
    checked = possibly_among(sent.select("document", "row", mark), "row", unmarked)
    here = checked.filter("NOT among").select("document", "mark", F.lit(None).cast("array<int>").alias("dropped"))
    moved = checked.filter("among").join(unmarked, "row", "left").select("document", "mark", "dropped")
    by_mark = F.expr(f"array_join(filter(lines, (line, i) -> i >= {_MARKED_LINES} OR getbit(mark, i) = 0), '\n')")
    by_place = F.expr("array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> element_at(lines, i + 1)), '\n')")
    return (
        here.union(moved)
        .withColumn("lines", F.when((F.col("mark") != 0) | F.col("dropped").isNotNull(), F.split(text, "\n")))
        .select(
            "document",
            F.when(F.col("mark") != 0, by_mark).when(F.col("dropped").isNotNull(), by_place).otherwise(text).alias("text"),
            (F.bit_count("mark") + F.expr("coalesce(size(dropped), 0)")).alias("n_dropped"),
        )
    )


def repeated_lines_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one has, exactly or nearly."""
    return without_repeated_lines(documents(spark, root)).select("document.doc_id", "text", "n_dropped")
