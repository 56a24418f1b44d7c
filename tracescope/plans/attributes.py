"""Machine attributes from their change log.

Each log row sets an attribute of a machine, or deletes it when
``attribute_deleted`` is true.  The deciding row of a (machine, attribute)
pair is its latest one; at equal times a deletion wins, otherwise the
largest value (a NULL value loses).  Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracescope.operators.rows import count_where, distinct_rows, latest
from tracescope.session import scratch_path
from tracescope.sources.files import read_table
from tracescope.sources.tables import VersionedTable

PAIR = ["machine_id", "attribute_name"]
AS_OF = 1_000_000_000_000
MERGE_FROM = 1_000_000_000_000
MERGE_TO = 2_000_000_000_000


def machine_attributes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_attributes")


def deciding_rows(changes: DataFrame) -> DataFrame:
    """Per (machine, attribute): the deciding change (time, deleted, value)."""
    return (
        distinct_rows(changes)
        .groupBy(*PAIR)
        .agg(latest("time", "attribute_deleted", "attribute_value").alias("_d"))
        .select(
            *PAIR,
            F.col("_d.attribute_value").alias("attribute_value"),
            F.col("_d.time").alias("set_time"),
            F.col("_d.attribute_deleted").alias("deleted"),
        )
    )


def attributes_as_of(changes: DataFrame, t: int | None = None) -> DataFrame:
    """Attributes standing after every change at or before ``t`` (all when None)."""
    rows = changes if t is None else changes.filter(F.col("time") <= F.lit(t))
    return deciding_rows(rows).filter(~F.col("deleted")).drop("deleted")


def merge_changes(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of changes to a current-attributes table (upsert and delete).

    Both sides are keyed by (machine, attribute), so the full outer join is
    a co-partitioned merge; applying the same batch twice gives the same table.
    """
    decided = deciding_rows(batch)
    j = current.alias("c").join(decided.alias("b"), PAIR, "full_outer")
    keep = F.col("b.set_time").isNull() | ~F.col("b.deleted")
    take_batch = F.col("b.set_time").isNotNull()
    return j.filter(keep).select(
        *PAIR,
        F.when(take_batch, F.col("b.attribute_value")).otherwise(F.col("c.attribute_value")).alias("attribute_value"),
        F.when(take_batch, F.col("b.set_time")).otherwise(F.col("c.set_time")).alias("set_time"),
    )


def merge_attributes_job(
    spark: SparkSession, changes: DataFrame, table_path: str, t0: int = MERGE_FROM, t1: int = MERGE_TO
) -> DataFrame:
    """Build the stored table as of ``t0`` at ``table_path``, merge the changes in
    (t0, t1] into it as a new table version, and return the stored result."""
    table = VersionedTable(spark, table_path)
    if table.current_version() is None:
        table.commit(attributes_as_of(changes, t0))
    batch = changes.filter((F.col("time") > F.lit(t0)) & (F.col("time") <= F.lit(t1)))
    table.commit(merge_changes(table.read(), batch))
    return table.read()


def attribute_value_intervals(changes: DataFrame) -> DataFrame:
    """Each value a machine attribute held, with the interval it held it.

    The change log is first reduced to one deciding change per pair and time
    (deletion wins, else the largest value).  Consecutive settings of the
    same value form one interval; it starts at the first of them and ends at
    the pair's next change (a deletion or another value), NULL while the
    value still holds.  Windows run per (machine, attribute), whose log is
    short.
    """
    per_time = (
        distinct_rows(changes)
        .groupBy(*PAIR, "time")
        .agg(latest("time", "attribute_deleted", "attribute_value").alias("_d"))
        .select(*PAIR, "time", F.col("_d.attribute_deleted").alias("deleted"),
                F.col("_d.attribute_value").alias("attribute_value"))
    )
    w = Window.partitionBy(*PAIR).orderBy("time")
    prev_deleted = F.lag("deleted").over(w)
    prev_value = F.lag("attribute_value").over(w)
    starts = (
        F.col("deleted") | prev_deleted.isNull() | prev_deleted | ~F.col("attribute_value").eqNullSafe(prev_value)
    )
    marked = per_time.withColumn("_new", starts.cast("int")).withColumn(
        "_next", F.lead("time").over(w)
    ).withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        marked.filter(~F.col("deleted"))
        .groupBy(*PAIR, "_grp")
        .agg(
            F.first("attribute_value").alias("attribute_value"),
            F.min("time").alias("valid_from"),
            F.max_by("_next", "time").alias("valid_to"),
        )
        .drop("_grp")
    )


def attribute_value_distribution(changes: DataFrame) -> DataFrame:
    return (
        attributes_as_of(changes)
        .groupBy("attribute_name", "attribute_value")
        .agg(F.count(F.lit(1)).alias("n_machines"))
    )


def attribute_churn(changes: DataFrame) -> DataFrame:
    ev = distinct_rows(changes)
    change = (F.col("time") > 0) & ~F.col("attribute_deleted")
    deletion = F.col("attribute_deleted")
    return ev.groupBy("attribute_name").agg(
        F.count_distinct("machine_id").alias("n_machines"),
        count_where(change).alias("n_changes"),
        count_where(deletion).alias("n_deletions"),
        F.count_distinct(F.when(change | deletion, F.col("machine_id"))).alias("n_changed_machines"),
    )


def machine_attributes_current_query(spark: SparkSession, root: str) -> DataFrame:
    return attributes_as_of(machine_attributes(spark, root))


def machine_attributes_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return attributes_as_of(machine_attributes(spark, root), AS_OF)


def attribute_value_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    return attribute_value_distribution(machine_attributes(spark, root))


def merge_machine_attributes_query(spark: SparkSession, root: str) -> DataFrame:
    return merge_attributes_job(
        spark, machine_attributes(spark, root), scratch_path(spark, "machine_attributes_current")
    )


def attribute_value_intervals_query(spark: SparkSession, root: str) -> DataFrame:
    return attribute_value_intervals(machine_attributes(spark, root))


def attribute_churn_query(spark: SparkSession, root: str) -> DataFrame:
    return attribute_churn(machine_attributes(spark, root))


def _as_of_sql(cond: str) -> str:
    return f"""
WITH ev AS (SELECT DISTINCT * FROM machine_attributes WHERE {cond}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name
     ORDER BY time DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn FROM ev)
SELECT machine_id, attribute_name, attribute_value, time AS set_time
FROM ranked WHERE rn = 1 AND NOT attribute_deleted
"""


MACHINE_ATTRIBUTES_CURRENT_SQL = _as_of_sql("true")
MACHINE_ATTRIBUTES_AS_OF_SQL = _as_of_sql(f"time <= {AS_OF}")
MERGE_MACHINE_ATTRIBUTES_SQL = _as_of_sql(f"time <= {MERGE_TO}")

ATTRIBUTE_VALUE_DISTRIBUTION_SQL = (
    "WITH cur AS (" + MACHINE_ATTRIBUTES_CURRENT_SQL + """)
SELECT attribute_name, attribute_value, count(*) AS n_machines FROM cur
GROUP BY attribute_name, attribute_value
"""
)

ATTRIBUTE_CHURN_SQL = """
SELECT attribute_name, count(DISTINCT machine_id) AS n_machines,
  count(*) FILTER (WHERE time > 0 AND NOT attribute_deleted) AS n_changes,
  count(*) FILTER (WHERE attribute_deleted) AS n_deletions,
  count(DISTINCT machine_id) FILTER (WHERE (time > 0 AND NOT attribute_deleted) OR attribute_deleted)
    AS n_changed_machines
FROM (SELECT DISTINCT * FROM machine_attributes) GROUP BY attribute_name
"""

ATTRIBUTE_VALUE_INTERVALS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM machine_attributes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name, time
     ORDER BY attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn FROM ev),
t AS (SELECT machine_id, attribute_name, time, attribute_deleted AS deleted, attribute_value FROM r WHERE rn = 1),
m AS (
  SELECT *,
    lag(deleted) OVER w AS pd, lag(attribute_value) OVER w AS pv, lead(time) OVER w AS nxt
  FROM t WINDOW w AS (PARTITION BY machine_id, attribute_name ORDER BY time)),
g AS (
  SELECT *, sum(CASE WHEN deleted OR pd IS NULL OR pd OR attribute_value IS DISTINCT FROM pv THEN 1 ELSE 0 END)
    OVER (PARTITION BY machine_id, attribute_name ORDER BY time ROWS UNBOUNDED PRECEDING) AS grp
  FROM m)
SELECT machine_id, attribute_name, any_value(attribute_value) AS attribute_value, min(time) AS valid_from,
  arg_max_null(nxt, time) AS valid_to
FROM g WHERE NOT deleted GROUP BY machine_id, attribute_name, grp
"""
