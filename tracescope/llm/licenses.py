"""License notices in texts, found by diagonal voting.

Every run of two words of every text is hashed and joined with the runs of the
license templates.  A hit at word p of the text and word q of the template votes
for the diagonal p - q: words that stand in the template's order vote for the
same one.  Votes are summed per diagonal; neighbouring diagonals, which an
inserted or missing word separates, are merged; and a span counts when enough different
template positions matched on diagonals so close that their words stand together.
Such a span is then verified: only those votes count that follow each other both in
the text and in the template, so a notice whose parts changed places is none.
A phrase must match in full on one diagonal, so each of its places is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.llm.staging import documents

# Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common license notices.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "http www apache org licenses license 2 0",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "creative-commons": "this work is licensed under a creative commons attribution",
    "all-rights-reserved": "all rights reserved",
}

COVERAGE = 0.85  # share of a notice's word pairs that a span must hold
NEIGHBOURS = 3  # diagonals that merge lie at most so far apart
DRIFT = 10  # words that may be inserted in a notice or missing from it, in all
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_PAIR = np.uint64(0x9E3779B97F4A7C15)  # any odd number: makes a pair's hash depend on the order
_CACHED_WORDS = 700_000
_ROWS = 200_000  # of one Arrow batch


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def pair_hashes(text: str, known: _Hashes) -> tuple[int, np.ndarray]:
    """The number of words of a text and the hash of every two consecutive ones."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return len(words), (hashes[:-1] * _PAIR + hashes[1:]).view(np.int64)


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    known = _Hashes()
    rows = []
    texts = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    for number, (text, label, whole) in enumerate(texts):
        _, pairs = pair_hashes(text, known)
        rows += [(int(pair), number, i, len(pairs), label, whole) for i, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, template int, at int, pairs int, label string, phrase boolean")


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its word pairs as (row, position, hash), and one row with position -1 - number of words and the text's id."""
    known = _Hashes()
    rows, places, values, ids, size = [], [], [], [], 0

    def batch() -> pa.RecordBatch:
        lasts = np.cumsum([len(v) for v in values]) - 1
        missing = np.zeros(size, bool)
        missing[lasts] = [i is None for i in ids]
        joined = np.concatenate(values)
        joined[lasts] = [i or 0 for i in ids]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(rows)), pa.array(np.concatenate(places)), pa.array(joined, mask=missing)], names=["row", "place", "value"]
        )

    for b in batches:
        for row, doc, text in zip(b["row"].to_pylist(), b["doc_id"].to_pylist(), b["text"]):
            if len(known) > _CACHED_WORDS:
                known.clear()
            n, found = pair_hashes(text.as_py() or "", known)
            rows.append(np.full(len(found) + 1, row, np.int64))
            places.append(np.append(np.arange(len(found), dtype=np.int64), -1 - n))
            values.append(np.append(found, 0))
            ids.append(doc)
            size += len(found) + 1
            if size >= _ROWS:
                yield batch()
                rows, places, values, ids, size = [], [], [], [], 0
    if rows:
        yield batch()


def _in_order(votes: str) -> Column:
    """The most votes that rise both in the template and in the text; ``votes`` are (at, -place), sorted.

    Each place replaces the first end of a rising run that it doesn't exceed, or makes the longest run longer.
    """
    ends = "concat(filter(ends, e -> e < -vote.back), array(-vote.back), slice(filter(ends, e -> e >= -vote.back), 2, size(ends) + 1))"
    return F.expr(f"size(aggregate({votes}, cast(array() AS array<bigint>), (ends, vote) -> {ends}))")


def scan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """License spans of every text: doc_id, n_words and spans, an array of (label, phrase, first_word, coverage).

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased.  ``phrase`` tells places of a whole
    phrase from spans of a notice; both overlap freely.  NULL and empty texts have no words and no spans; a repeated
    row is a text of its own; an empty table gives an empty result.  Templates need two words or more and are broadcast:
    their size doesn't depend on the data.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pairs = texts.mapInArrow(_word_pairs, "row long, place long, value long").withColumn("pair", F.expr("if(place >= 0, value, NULL)"))
    hits = pairs.join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "pair", "left").filter("place < 0 OR template IS NOT NULL")
    diagonals = hits.groupBy("row", "template", F.when(F.col("place") >= 0, F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.max(F.expr("if(place < 0, struct(-1 - place AS n_words, value AS doc_id), NULL)")).alias("text"),
        F.collect_set("at").alias("matched"),
        F.first("pairs").alias("pairs"),
        F.first("label").alias("label"),
        F.first("phrase").alias("phrase"),
    )
    # Phrases keep their diagonals apart; those of a notice merge where they lie close.
    ordered = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > NEIGHBOURS, F.lit(True))
    # Votes that a chain of merged diagonals gathers from all over a text don't add up, only those within the drift.
    together = ordered.rangeBetween(0, DRIFT)
    near = F.expr("size(array_distinct(votes.at)) / pairs")
    coverage = F.when(near >= COVERAGE, _in_order("votes") / F.col("pairs"))
    spans = (
        diagonals.filter("template IS NULL OR NOT phrase OR size(matched) = pairs")
        .withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(ordered))
        .withColumn("votes", F.expr("transform(matched, m -> struct(m AS at, -(diagonal + m) AS back))"))
        .withColumn("votes", F.array_sort(F.flatten(F.collect_list("votes").over(together))))
        .withColumn("best", F.struct(coverage.alias("coverage"), "diagonal"))
        .groupBy("row", "template", "span")
        .agg(F.max("text").alias("text"), F.max("best").alias("best"), F.first("label").alias("label"), F.first("phrase").alias("phrase"))
        .select("row", "text", "label", "phrase", "best.coverage", F.col("best.diagonal").alias("first_word"))
    )
    found = F.when(F.col("coverage") >= COVERAGE, F.struct("label", "phrase", F.greatest("first_word", F.lit(0)).alias("first_word"), "coverage"))
    per_text = spans.groupBy("row").agg(F.max("text").alias("text"), F.sort_array(F.collect_list(found)).alias("spans"))
    return per_text.select("text.doc_id", "text.n_words", "spans")


def license_labels(spans: DataFrame) -> DataFrame:
    """Labels of each scanned text: n_base counts the places of phrases, labels also has those of notices, score the best coverage."""
    base = F.expr("filter(spans, s -> s.phrase)")

    def joined(found: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(found["label"])))

    return spans.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans")["coverage"]), F.lit(0.0)).alias("score"),
    )


def license_labels_query(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return license_labels(scan(documents(spark, root)))
