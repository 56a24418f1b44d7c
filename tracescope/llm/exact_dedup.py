"""Exact de-duplication of texts with a two-pass Bloom filter.

Texts are read once, to write a narrow table of their SHA-256 digests.  Pass
one hashes every digest to two bits of a blocked Bloom filter and keeps the
bits that were hit more than once.  Pass two probes the filter: a row with a
bit that was hit once has no copy and goes straight to the result.  Only the
others, the repeated texts and a few false positives, are shuffled by digest
and grouped.  The filter has 16 bits per row up to a fixed size, so it can be
broadcast; on more rows than it was made for it lets more rows through to the
exact grouping and the result stays the same.

Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.llm.staging import documents, staged

BLOCK_BITS = 32768  # bits of one bitmap of bitmap_construct_agg
BITS_PER_ROW = 16


def _bit_is_set(bitmap: str, bit: str):
    byte = F.conv(F.hex(F.expr(f"substring({bitmap}, {bit} div 8 + 1, 1)")), 16, 10).cast("int")
    return F.expr(f"1 << ({bit} % 8)").bitwiseAND(byte) != 0


def _hashed(df: DataFrame, key: str, blocks: int) -> DataFrame:
    """``df`` with the filter's block and two bits for each key."""
    return df.withColumn("_hash", F.xxhash64(key)).select(
        *df.columns,
        F.expr(f"pmod(_hash, {blocks})").alias("_block"),
        F.expr("int(shiftrightunsigned(_hash, 34) & 32767)").alias("_bit1"),
        F.expr("int(shiftrightunsigned(_hash, 49))").alias("_bit2"),
    )


def _blocks(rows: int, filter_megabytes: int) -> int:
    return max(1, min(filter_megabytes * 1024 * 1024 * 8 // BLOCK_BITS, -(-rows * BITS_PER_ROW // BLOCK_BITS)))


def _probe(df: DataFrame, key: str, bits: DataFrame, blocks: int, found: str) -> DataFrame:
    """``df`` with a boolean ``found``: whether both bits of its key are in ``bits`` (_block, _bit)."""
    bloom = bits.groupBy("_block").agg(F.bitmap_construct_agg(F.col("_bit")).alias("_bitmap"))
    both = _bit_is_set("_bitmap", "_bit1") & _bit_is_set("_bitmap", "_bit2")
    return _hashed(df, key, blocks).join(F.broadcast(bloom), "_block", "left").select(*df.columns, F.coalesce(both, F.lit(False)).alias(found))


def possibly_repeated(digests: DataFrame, digest: str, filter_megabytes: int = 64) -> DataFrame:
    """``digests`` with a boolean ``repeated``: false only where no other row has the digest."""
    blocks = _blocks(digests.count(), filter_megabytes)
    bits = (
        _hashed(digests.select(digest), digest, blocks)
        .select("_block", F.explode(F.array_distinct(F.array("_bit1", "_bit2"))).alias("_bit"))
        .groupBy("_block", "_bit")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .filter("_hits > 1")
    )
    return _probe(digests, digest, bits, blocks, "repeated")


def possibly_among(df: DataFrame, key: str, keys: DataFrame, filter_megabytes: int = 64) -> DataFrame:
    """``df`` with a boolean ``among``: false only where its key isn't in the column of that name of ``keys``."""
    blocks = _blocks(keys.count(), filter_megabytes)
    bits = _hashed(keys.select(key), key, blocks).select("_block", F.explode(F.array("_bit1", "_bit2")).alias("_bit"))
    return _probe(df, key, bits, blocks, "among")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_megabytes: int = 64) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical; NULL counts as the empty text.  Of equal texts the row with the
    largest id stays (a NULL id is smallest); of repeated rows with that id exactly one stays.  An empty table
    gives an empty result.  Other columns of ``docs`` are not read.
    """
    digests = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    checked = possibly_repeated(digests, "text_sha256", filter_megabytes)
    alone = checked.filter("NOT repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    candidates = checked.filter("repeated").drop("repeated")
    # Written out, so that the join below reads both sides by plain shuffles, which Spark splits where a text has very many copies.
    groups = staged(
        candidates.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("last")),
        "copy-groups",
    )
    grouped = candidates.join(groups, "text_sha256").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256"
    )
    return alone.union(grouped)


def exact_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    return find_copies(documents(spark, root))


# DuckDB statement of the same result for tables whose doc_id is unique.
EXACT_COPIES_SQL = """
WITH t AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
