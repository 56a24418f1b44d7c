"""From raw documents to packed training sequences, one table per stage.

Documents of poor quality go, then lines that an earlier document has, then near
copies of whole documents.  The rest is mixed by source weight and packed.  Each
stage's result is written before the next reads it, so a lost executor or a
failed stage costs no finished work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm import line_dedup, mixing, packing, quality, simhash
from tracescope.llm.staging import documents, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # A short text can be a good one, so only its lines count.
    return quality.good_documents(docs, model, min_words=1)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    cleaned = line_dedup.without_repeated_lines(docs)
    changed = F.col("document").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long"))
    return cleaned.select(changed.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
