"""Passages that stand more than once in a corpus, found by suffix arrays of small parts of it.

A passage is a string of at least ``min_bytes`` bytes that also starts anywhere
else.  One suffix array of the whole corpus would not fit a task, so texts are
cut into regions first: every window of ``min_bytes`` bytes chooses the smallest
hash of the short strings within it, and neighbouring windows with the same
choice form a region.  Equal windows choose equal strings, so they meet under
the same key wherever they stand.  Keys that stand once are left out, and equal
regions are carried once with their number.

The rest is dealt into blocks by key.  A block's Burrows-Wheeler transform is
searched breadth-first: extending all intervals of equal prefixes by one
character in front of them finds the places where neighbouring suffixes differ
after 0, 1, 2 ... characters.  The search stops at ``min_bytes``; suffixes that are
still together then share a passage.

A key with very many different regions, as a common line gives, is split: its
regions are halved by where the key stands in the window, and the halves have
longer keys.  After a few halvings, only equal windows share a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm.exact_dedup import possibly_among
from tracescope.llm.staging import documents, staged

MIN_BYTES = 400
BLOCK_BYTES = 1 << 20  # text of one suffix array, about
MOST_ALIKE = 2000  # different regions with one key in a block
_WINDOWS = 1 << 16  # windows whose hashes are in memory at once
_END = 0xFF  # a byte that UTF-8 never uses


def _gram_size(min_bytes: int) -> int:
    """Length of the strings that windows choose from, a power of two."""
    return 1 << (max(1, min(256, min_bytes) // 4).bit_length() - 1)


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on."""
    h, base, length = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while length < size:
        h = h[:-length] * np.uint64(pow(base, length, 1 << 64)) + h[length:]
        length *= 2
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def _choices(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` neighbouring hashes, the first of equal ones."""
    bits = np.uint64(len(hashes).bit_length())
    low = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[: size - width], low[width - size :])
    return (low & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)


def _regions(min_bytes: int):
    """Cuts texts into regions: row, first byte, number of windows, bytes before the key's string, key and digest."""
    gram = _gram_size(min_bytes)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_string())
            offsets, content = texts.buffers()[1:]
            ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            rows, found = batch["row"].to_numpy(), []
            data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
            view = memoryview(data)
            for start in range(int(ends[0]), int(ends[-1]) - min_bytes + 1, _WINDOWS):
                part = data[start : min(start + _WINDOWS + min_bytes - 1, int(ends[-1]))]
                hashes = _gram_hashes(part, gram)
                chosen = _choices(hashes, min_bytes - gram + 1)
                # A region ends where the choice changes and where its text ends.
                texts_here = ends[np.searchsorted(ends, start) : np.searchsorted(ends, start + len(chosen))]
                cuts = np.concatenate([np.flatnonzero(np.diff(chosen)) + 1, texts_here - start, texts_here - start - min_bytes + 1, [0, len(chosen)]])
                cuts = np.unique(cuts[(cuts >= 0) & (cuts <= len(chosen))])
                first, windows = cuts[:-1], np.diff(cuts)
                text = np.searchsorted(ends, first + start, "right") - 1
                whole = first + start + min_bytes <= ends[text + 1]
                first, windows, text = first[whole], windows[whole], text[whole]
                at = chosen[first]
                stops = (first + start + windows + min_bytes - 1).tolist()
                digests = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip((first + start).tolist(), stops)]
                found.append((rows[text], first + start - ends[text], windows, at - first, hashes[at].view(np.int64), np.array(digests, np.uint64).view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["row", "first", "windows", "before", "key", "digest"])

    return task


def prefix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data``, read as a ring, in the order of the ``depth`` bytes that start there; ties in any order."""
    n, reach = len(data), min(8, depth)
    key = np.zeros(n, np.uint64)
    for i in range(reach):
        key = key << np.uint64(8) | np.roll(data, -i)
    order = np.argsort(key)
    key = key[order]
    new = np.append(True, key[1:] != key[:-1])
    rank = np.empty(n, np.int64)
    while True:
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, n))
        rank[order] = np.repeat(starts, sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if reach >= depth or not len(tied):
            return order
        step = min(reach, depth - reach)
        at = order[tied]
        pair = rank[at] * n + rank[(at + step) % n]
        by_pair = np.argsort(pair)
        order[tied], pair = at[by_pair], pair[by_pair]
        new[tied] = np.append(True, pair[1:] != pair[:-1])
        reach += step


def prefix_groups(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in ``order``, whether its first ``depth`` bytes differ from those of the place before.

    Intervals of equal prefixes are extended backwards on the Burrows-Wheeler transform, shortest prefixes first.
    """
    n = len(data)
    transform = data[order - 1]
    by_byte = np.argsort(transform, kind="stable")
    back = np.empty(n, np.int32)  # where the place one byte earlier stands in the order
    back[by_byte] = np.arange(n, dtype=np.int32)
    same = np.diff(transform[by_byte]) == 0
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)  # the next and last place with the same byte
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    together = np.ones(n + 1, bool)
    together[[0, n]] = False
    low, high = np.array([0], np.int32), np.array([n - 1], np.int32)
    for _ in range(depth):
        widths = high - low + 1
        stops = np.cumsum(widths)
        at = np.arange(stops[-1], dtype=np.int32) + np.repeat((low - stops + widths).astype(np.int32), widths)
        # Each byte in an interval gives one longer interval, from its first to its last place there.
        low = np.sort(back[at[previous[at] < np.repeat(low, widths)]])
        high = np.sort(back[at[following[at] > np.repeat(high, widths)]])
        fresh = together[high + 1]
        low, high = low[fresh], high[fresh]
        together[high + 1] = False
        if not len(low):
            break
    return ~together[:n]


def repeated_windows(texts: list[bytes], counts: np.ndarray, min_bytes: int) -> np.ndarray:
    """Runs (text, first, last) of places whose ``min_bytes`` bytes start at several places, text i standing counts[i] times."""
    data = np.frombuffer(b"".join(t + bytes([_END]) for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(data))
    weight = np.where(left > min_bytes, np.repeat(np.minimum(counts, 2), sizes), 0)
    order = prefix_order(data, min_bytes)
    groups = np.flatnonzero(prefix_groups(data, order, min_bytes))
    total = np.repeat(np.add.reduceat(weight[order], groups), np.diff(np.append(groups, len(data))))
    repeated = np.zeros(len(data) + 2, np.int8)
    repeated[order[(total > 1) & (weight[order] > 0)] + 1] = 1
    first, after = np.flatnonzero(np.diff(repeated) == 1), np.flatnonzero(np.diff(repeated) == -1)
    text = np.searchsorted(starts, first, "right") - 1
    return np.stack([text, first - starts[text], after - 1 - starts[text]], axis=1)


def _solved(regions: DataFrame, min_bytes: int, blocks: int) -> DataFrame:
    """Runs (key, digest, start, last) of repeated windows within regions whose keys are all in one block."""

    def solve(block: pa.Table) -> pa.Table:
        runs = repeated_windows(block["content"].to_pylist(), block["n"].to_numpy(), min_bytes)
        of = block.select(["key", "digest"]).take(pa.array(runs[:, 0]))
        return of.append_column("start", pa.array(runs[:, 1])).append_column("last", pa.array(runs[:, 2]))

    dealt = regions.select("key", "digest", "n", "content", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
    return dealt.groupBy("block").applyInArrow(solve, "key long, digest long, start long, last long")


def _counted(regions: DataFrame, *more: str) -> DataFrame:
    """Regions (key, digest) whose key stands more than once, with ``n``, how often each stands, and ``alike``, the regions of its key."""
    one = regions.groupBy("key", "digest").agg(F.sum("n").alias("n"), F.min(F.struct(*more)).alias("one"))
    keys = one.groupBy("key").agg(F.sum("n").alias("key_n"), F.count(F.lit(1)).alias("alike")).filter("key_n > 1").drop("key_n")
    return one.join(keys, "key").select("key", "digest", "n", "alike", "one.*")


def _halved(regions: DataFrame, min_bytes: int) -> DataFrame:
    """Both halves of each region: windows with less than, and with at least, the middle of ``low`` to ``high`` bytes before the key's string."""
    middle = F.expr("(low + high) div 2")
    parts = F.explode(F.array(F.struct(F.col("low").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("high").alias("b"))))
    a, b, before = F.col("part.a"), F.col("part.b"), F.col("before")
    most, least = F.least(before, b - 1), F.greatest(before - F.col("windows") + 1, a)
    content = F.col("content").substr((before - most + 1).cast("int"), (most - least + min_bytes).cast("int"))
    # The bytes that all windows of the half have, wherever they begin.
    core = F.col("content").substr((before - a + 1).cast("int"), (a - b + 1 + min_bytes).cast("int"))
    return (
        regions.withColumn("part", parts)
        .filter(most >= least)
        .select(
            F.struct("key", "digest").alias("whole"),
            (before - most).alias("shift"),
            "n",
            F.xxhash64(core, a).alias("key"),
            F.xxhash64(content, b).alias("digest"),
            (most - least + 1).alias("windows"),
            most.alias("before"),
            a.alias("low"),
            b.alias("high"),
            content.alias("content"),
        )
    )


def _repeated_runs(regions: DataFrame, min_bytes: int, most_alike: int) -> DataFrame:
    """Runs (key, digest, start, last) of repeated windows; ``regions`` have their content and the range in which the key's string stands."""
    size, alike = regions.agg(F.sum(F.col("windows") + min_bytes), F.max("alike")).first()
    hot = F.col("alike") > most_alike
    runs = _solved(regions.filter(~hot), min_bytes, (size or 0) // BLOCK_BYTES + 1)
    if (alike or 0) <= most_alike:
        return runs
    halves = staged(_halved(regions.filter(hot), min_bytes), "passage-halves")
    counted = staged(_counted(halves, "windows", "before", "low", "high", "content"), "passage-keys")
    found = _repeated_runs(counted, min_bytes, most_alike)
    of_whole = halves.select("whole", "shift", "key", "digest").join(found, ["key", "digest"])
    return runs.union(of_whole.select("whole.*", F.col("start") + F.col("shift"), F.col("last") + F.col("shift")))


def repeated_passages(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES, most_alike: int = MOST_ALIKE) -> DataFrame:
    """Per row of ``docs`` with repeated passages: row (monotonically_increasing_id) and spans, an array of (start, stop) in bytes that may overlap."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "row long, first long, windows long, before long, key long, digest long"
    regions = staged(numbered.mapInArrow(_regions(min_bytes), schema), "passage-regions")
    wanted = staged(_counted(regions.withColumn("n", F.lit(1)), "row", "first", "windows", "before"), "passage-keys")

    # Only texts that hold the first of several regions are needed.
    here = wanted.groupBy("row").agg(F.collect_list(F.struct("key", "digest", "n", "alike", "first", "windows", "before")).alias("regions"))
    held = possibly_among(numbered, "row", wanted).filter("among").join(here, "row")
    widest = min_bytes - _gram_size(min_bytes) + 1
    content = f"substring(binary(text), int(r.first + 1), int(r.windows + {min_bytes - 1})) AS content"
    cut = F.expr(f"inline(transform(regions, r -> struct(r.key, r.digest, r.n, r.alike, r.windows, r.before, {content})))")
    contents = staged(held.select(cut).withColumns({"low": F.lit(0).cast("long"), "high": F.lit(widest).cast("long")}), "passage-contents")
    runs = staged(_repeated_runs(contents, min_bytes, most_alike), "passage-runs")
    span = F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("last") + min_bytes).alias("stop"))
    return regions.select("row", "first", "key", "digest").join(runs, ["key", "digest"]).groupBy("row").agg(F.collect_list(span).alias("spans"))


def without_repeated_passages(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES, most_alike: int = MOST_ALIKE) -> DataFrame:
    """One row per input row: document (the whole row), kept (bytes), n_bytes, n_removed and n_spans.

    Texts are read as UTF-8.  Every byte that a string of ``min_bytes`` bytes covers which also starts anywhere else, in
    this text or another, is removed, so all copies of a passage go; n_spans counts the runs removed.  Passages never
    cross texts.  NULL texts count as empty, repeated rows are texts of their own, and an empty table gives an empty result.
    ``docs`` is read several times and must give its rows in the same order, as a table in files does.
    """

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, stop in zip(texts, starts, stops):
            if first is None:
                rows.append((data, 0, 0))
                continue
            by_start = np.argsort(first)
            first, stop = first[by_start], np.maximum.accumulate(stop[by_start])
            apart = np.flatnonzero(first[1:] > stop[:-1])
            opens, closes = first[np.append(0, apart + 1)], stop[np.append(apart, len(stop) - 1)]
            kept = b"".join(data[a:b] for a, b in zip([0, *closes.tolist()], [*opens.tolist(), len(data)]))
            rows.append((kept, int((closes - opens).sum()), len(opens)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    spans = staged(repeated_passages(docs, text_col, min_bytes, most_alike), "passage-spans")
    data = F.coalesce(F.col("document")[text_col], F.lit("")).cast("binary")
    checked = possibly_among(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "row", spans)
    same = checked.filter("NOT among").select("document", data.alias("kept"), F.octet_length(data).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    changed = checked.filter("among").join(spans, "row", "left").select("document", data.alias("data"), cut(data, F.col("spans.start"), F.col("spans.stop")).alias("done"))
    return same.union(changed.select("document", "done.kept", F.octet_length("data").cast("long"), "done.n_removed", "done.n_spans"))


def repeated_passages_query(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that stand more than once."""
    return without_repeated_passages(documents(spark, root)).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
