"""Fixity audit of web archives: find damaged records by comparing hash trees.

Each record of an archive file is hashed.  A range of offsets is hashed from its
records in order, and a range of ranges from theirs, up to a root per file.  Two
replicas agree where their roots do; where they don't, only the ranges below a
mismatch are compared, down to the records that differ.  Trees are small tables
that can be kept beside a replica, so the next audit reads no record twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracescope.llm.staging import staged

RANGE_BYTES = 1 << 20  # offsets that the lowest range covers
FANOUT = 16
LEVELS = 5  # levels of ranges: the top one covers 64 GiB; a larger file has several roots
ARCHIVE_PAGES = 1000  # about so many pages go into one archive file


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pages as WARC response records: archive (file name), offset and record (bytes).

    NULL addresses and pages are written as empty ones.  An archive holds about ARCHIVE_PAGES pages, ordered by id.
    Repeated rows are records of their own, one after the other; an empty table gives no records.
    """
    files = -(-pages.count() // ARCHIVE_PAGES) or 1
    body = F.coalesce(F.col(html_col), F.lit(""))
    url = F.coalesce(F.col(url_col), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    records = pages.select(
        F.format_string("pages-%06d.warc", F.pmod(F.xxhash64(id_col), F.lit(files))).alias("archive"),
        F.col(id_col).alias("page"),
        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"),
    )
    before = Window.partitionBy("archive").orderBy("page", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def hash_tree(records: DataFrame) -> DataFrame:
    """Nodes (archive, level, place, hash) over ``records`` (archive, offset, record).

    Level 0 has the records by offset, level 1 ranges of RANGE_BYTES, each further level FANOUT ranges of the one below.
    NULL records hash like empty ones; records that share an offset are all part of its hash; an empty table has no nodes.
    """

    def combined() -> Column:
        parts = F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda n: F.concat_ws(":", n["place"], n["hash"]))
        return F.sha2(F.array_join(parts, ","), 256)

    record = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    # A task hashes its records before any row is shuffled.
    hashes = records.select("archive", F.col("offset").cast("long").alias("place"), record.alias("hash"))
    level = staged(
        hashes.groupBy("archive", "place").agg(F.array_join(F.sort_array(F.collect_list("hash")), "+").alias("hash")), "record-hashes"
    )
    nodes = level.withColumn("level", F.lit(0))
    for number in range(1, LEVELS + 1):
        width = RANGE_BYTES if number == 1 else FANOUT
        level = level.groupBy("archive", F.expr(f"place div {width}").alias("range")).agg(combined().alias("hash")).withColumnRenamed("range", "place")
        nodes = nodes.unionByName(level.withColumn("level", F.lit(number)))
    return staged(nodes, "hash-tree")


def damaged_records(tree: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two hash trees: archive, offset and state (changed, missing or extra in the replica).

    Trees without nodes are those of empty archives; all records of the other one differ.
    """

    def compared(level: int, parents: DataFrame | None) -> DataFrame:
        sides = []
        for side, name in ((tree, "hash"), (replica, "other")):
            nodes = side.filter(F.col("level") == level).select("archive", "place", F.col("hash").alias(name))
            if parents is not None:
                width = RANGE_BYTES if level == 0 else FANOUT
                nodes = nodes.withColumn("parent", F.expr(f"place div {width}")).join(parents, ["archive", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        return sides[0].join(sides[1], ["archive", "place"], "full").filter("NOT (hash <=> other)")

    parents = None
    for level in range(LEVELS, 0, -1):
        # Written out, so that the next level reads the mismatches instead of finding them again.
        parents = staged(compared(level, parents).select("archive", F.col("place").alias("parent")), "damaged-ranges")
    state = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("changed")
    return compared(0, parents).select("archive", F.col("place").alias("offset"), state.alias("state"))
