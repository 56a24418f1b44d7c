"""Mixing sources to target weights, without repeating any source too often.

Targets come from capped water-filling: the words of the mix are shared by
weight, a source whose share exceeds its size times ``max_epochs`` is held
there, and the excess is shared again by weight among the others until none is
above.  A source is then taken as many whole times as fit into its target, and
the rest is a sample: documents fall into buckets by a seeded hash of their id,
and buckets are drawn from the largest to the smallest, so that the many
ordinary ones make up for a few very long documents.  The smallest buckets are
dealt into finer ones, and the last few documents fill what is missing.  Only sizes are gathered,
and the choice for a document follows from its id and source, so texts aren't
shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm.staging import documents, staged

BUCKETS = 4096
SPLIT_BUCKETS = 4  # of each source, drawn document by document
WORD = r"[^\x20\x09-\x0D]+"


def water_fill(total: float, weights: dict, caps: dict) -> dict:
    """Share ``total`` by weight with no share above its cap; less than ``total`` only where all caps are reached."""
    shares, open_keys, left = {k: 0.0 for k in caps}, {k for k in caps if weights[k] > 0}, float(total)
    while open_keys:
        level = left / sum(weights[k] for k in open_keys)
        full = {k for k in open_keys if level * weights[k] >= caps[k]}
        if not full:
            return shares | {k: level * weights[k] for k in open_keys}
        shares |= {k: float(caps[k]) for k in full}
        left -= sum(caps[k] for k in full)
        open_keys -= full
    return shares


def cyclic_weights(sources: list, cycle: tuple[float, ...] = (3, 1, 2)) -> dict:
    """Weights dealt in turn to the sources in code-point order, NULL last."""
    ordered = sorted((s for s in sources if s is not None), key=lambda s: [ord(c) for c in s])
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered + [None] * (None in sources))}


def fill(sizes: np.ndarray, draws: np.ndarray, need: float, later: int = 0) -> np.ndarray:
    """Which items to take so that their sizes add up to ``need``, as an array of booleans.

    The largest are decided first, each by its draw from [0, 1) against the share still needed, and an item is only taken
    or left where the smaller ones can make up for it.  ``later`` is the size of what can be taken afterwards.
    """
    taken = np.zeros(len(sizes), bool)
    left, rest = need, int(sizes.sum()) + later
    share = need / rest if rest else 0
    for i in np.lexsort((draws, -sizes)):
        size = int(sizes[i])
        fits, spare = size <= left, rest - size >= left
        if not size:
            taken[i] = draws[i] < share
        elif fits and spare:
            taken[i] = draws[i] * rest < left
        elif fits or spare:
            taken[i] = fits
        else:
            taken[i] = size - left < left - (rest - size)
        left -= size * int(taken[i])
        rest -= size
    return taken


def _fill_by_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The buckets of one source to take whole, those to be filled by document, and the words these are to give."""
    rows = rows.sort_values(["size", "bucket"], ascending=False)
    sizes, buckets, need = rows["size"].to_numpy(), rows["bucket"].to_numpy(), rows["need"].iloc[0]
    by_document = np.zeros(len(rows), bool)
    by_document[np.flatnonzero(sizes)[-SPLIT_BUCKETS:]] = True
    whole_ones = ~by_document
    taken = fill(sizes[whole_ones], buckets[whole_ones] / BUCKETS, need, int(sizes[by_document].sum()))
    sampled, split = np.zeros(BUCKETS, bool), np.zeros(BUCKETS, bool)
    sampled[buckets[whole_ones][taken]] = True
    split[buckets[by_document]] = True
    source, left = rows["source"].iloc[0], need - sizes[whole_ones][taken].sum()
    row = (None if pd.isna(source) else source, rows["whole"].iloc[0], sampled, split, left)
    return pd.DataFrame([row], columns=["of", "whole", "sampled", "split", "left"], dtype=object)


def _fill_by_document(rows: pd.DataFrame) -> pd.DataFrame:
    # The lower bits of a draw are its bucket and its part of that.
    draws = (rows["draw"].to_numpy() // BUCKETS**2 % (1 << 40)) / (1 << 40)
    picked = rows["draw"][fill(rows["size"].to_numpy(), draws, rows["left"].iloc[0])]
    source = rows["source"].iloc[0]
    return pd.DataFrame([(None if pd.isna(source) else source, draw) for draw in picked], columns=["picked_source", "picked_draw"], dtype=object)


def _fill(sizes: DataFrame, bucket: str, needs: DataFrame) -> DataFrame:
    """For each source of ``needs`` (name, whole, need), which of its buckets to take, which to split, and what those are to give."""
    return (
        sizes.groupBy("source", F.col(bucket).alias("bucket"))
        .agg(F.sum("size").alias("size"))
        .join(F.broadcast(needs), F.col("source").eqNullSafe(F.col("name")))
        .groupBy("source")
        .applyInPandas(_fill_by_bucket, "of string, whole long, sampled array<boolean>, split array<boolean>, left double")
    )


def _draw(spark: SparkSession, sizes: DataFrame, totals: dict, targets: dict) -> tuple[DataFrame, DataFrame]:
    """Per source its whole repetitions and sampled buckets; and the draws of the documents picked one by one."""
    whole = {s: int(targets[s] // n) if n else 0 for s, n in totals.items()}
    needs = spark.createDataFrame([(s, whole[s], float(targets[s] - whole[s] * n)) for s, n in totals.items()], "name string, whole long, need double")
    first = staged(_fill(sizes, "bucket", needs), "sampled-buckets")

    def within(rows: DataFrame, rules: DataFrame, bucket: str) -> DataFrame:
        """The documents in buckets that ``rules`` split."""
        split = rules.select("of", "split", "left")
        return rows.join(F.broadcast(split), F.col("source").eqNullSafe(F.col("of"))).filter(F.col("split")[F.col(bucket)]).drop("of", "split")

    # What is split is dealt into buckets once more, so only about one document in a million is decided by itself.
    undecided = within(sizes, first, "bucket")
    second = staged(_fill(undecided.drop("left"), "part", first.select(F.col("of").alias("name"), "whole", F.col("left").alias("need"))), "sampled-parts")
    # Rows that share an id share its draw and are taken together.
    picked = (
        within(undecided.drop("left"), second, "part")
        .groupBy("source", "draw", "left")
        .agg(F.sum("size").alias("size"))
        .groupBy("source")
        .applyInPandas(_fill_by_document, "picked_source string, picked_draw long")
    )
    parts = second.select(F.col("of").alias("same"), F.col("sampled").alias("sampled_parts"))
    rules = first.join(F.broadcast(parts), F.col("of").eqNullSafe(F.col("same")), "left").drop("same", "left")
    return rules, staged(picked, "picked-documents")


def mix(
    docs: DataFrame,
    weights: dict | None = None,
    epochs: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: document (the whole row), doc_id, size, source_size, target and copies.

    The mix has ``epochs`` times the words of all documents, words being runs without ASCII white space.  ``weights``
    maps each source, NULL included, to its weight; by default 3, 1 and 2 in turn.  ``copies`` says how often the
    mix takes a document, at most ``max_epochs`` rounded up.  The same documents and seed give the same copies,
    however they are stored.  NULL and empty texts have size 0 and are taken as often as their source is whole
    or they are sampled.  Rows that share an id and source are taken alike.  An empty table gives an empty result.
    Weights and targets are worked out for all sources at once, so there may be thousands of sources, not millions.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).alias("source"),
        F.expr(f"coalesce(regexp_count(`{text_col}`, r'{WORD}'), 0)").cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"),
    ).withColumns({"bucket": F.pmod("draw", F.lit(BUCKETS)), "part": F.expr(f"pmod(draw, {BUCKETS**2}L) div {BUCKETS}")})
    sizes = staged(rows.drop("document"), "document-sizes")
    totals = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    weights = cyclic_weights(list(totals)) if weights is None else weights
    targets = water_fill(epochs * sum(totals.values()), weights, {s: max_epochs * n for s, n in totals.items()})
    rules, picked = _draw(spark, sizes, totals, targets)
    shares = spark.createDataFrame([(s, n, targets[s]) for s, n in totals.items()], "name string, source_size long, target double")
    # Rules have one row per source.
    in_part = F.coalesce(F.col("split")[F.col("bucket")] & F.col("sampled_parts")[F.col("part").cast("int")], F.lit(False))
    return (
        rows.join(F.broadcast(rules.join(shares, F.col("of").eqNullSafe(F.col("name")))), F.col("source").eqNullSafe(F.col("of")))
        .join(picked, F.col("source").eqNullSafe(F.col("picked_source")) & (F.col("draw") == F.col("picked_draw")), "left")
        .select(
            "document",
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("whole") + (F.col("sampled")[F.col("bucket")] | in_part | F.col("picked_draw").isNotNull()).cast("long")).alias("copies"),
        )
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, each as often as :func:`mix` takes it."""
    return mix(docs, **options).filter("copies > 0").select("document", F.explode(F.expr("sequence(1L, copies)"))).select("document.*")


def source_mix_query(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times all documents takes of each, by source weight."""
    return mix(documents(spark, root)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
