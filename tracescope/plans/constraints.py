"""Placement constraints against the machines that could satisfy them.

A task constraint (attribute name, operator, value v) is tested against a
machine's current value a of that attribute (absent when the machine lacks
it, present even when a is NULL).  Operator 0 holds when a equals v, or when v
is NULL and the attribute is absent; operator 1 holds when operator 0 doesn't;
operators 2 and 3 hold when a and v are both integers and a < v, resp. a > v.

Counting, for every constrained task, the live machines that satisfy all
of its constraints would naively pair every task with every machine.
Instead each live machine gets a dense index, each distinct attribute value
has a bitmap of the machines that carry it, each distinct constraint joins
these bitmaps to one of the machines it admits (or rejects), tasks are
grouped by their set of constraints, and each set's admitted machines are
one ``bitmap_and_agg`` of its admitting bitmaps minus one
``bitmap_or_agg`` of its rejecting bitmaps.  Rows produced are bounded by
(distinct constraints x distinct values of their attribute), whatever the
number of machines and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.functions.text import INTEGER_TEXT, integer_less
from tracescope.operators.ordering import global_sequence
from tracescope.plans.attributes import attributes_as_of, machine_attributes
from tracescope.plans.machines import machine_events, machine_state
from tracescope.plans.tasks import TASK, task_constraints

UNIVERSE = "*"


def _cid(name: Column, op: Column, value: Column) -> Column:
    """A string key identifying a distinct constraint."""
    return F.concat_ws(
        "\u0001", op.cast("string"), F.coalesce(name, F.lit("\u0002")), F.coalesce(value, F.lit("\u0002"))
    )


def _bitmaps(members: DataFrame, *keys: str) -> DataFrame:
    """(keys, bucket, bitmap) from (keys, idx) rows."""
    return members.groupBy(*keys, F.bitmap_bucket_number("idx").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("idx")).alias("bitmap")
    )


def eligible_machines(constraints: DataFrame, machines: DataFrame, attributes: DataFrame) -> DataFrame:
    live = machine_state(machines).filter("is_live").select("machine_id")
    indexed = global_sequence(live, F.col("machine_id")).select("machine_id", (F.col("seq") - 1).alias("idx"))
    attrs = attributes_as_of(attributes).join(indexed, "machine_id").select(
        "attribute_name", "attribute_value", "idx"
    )

    cons = constraints.select(
        *TASK, "attribute_name", "comparison_operator", "attribute_value"
    ).distinct()
    op, v = F.col("comparison_operator"), F.col("attribute_value")
    kind = (
        F.when((op == 0) & v.isNull(), F.lit("neg_has"))
        .when(op == 0, F.lit("pos_eq"))
        .when((op == 1) & v.isNull(), F.lit("pos_has"))
        .when(op == 1, F.lit("neg_eq"))
        .when(op.isin(2, 3), F.lit("pos_cmp"))
        .otherwise(F.lit("never"))
    )
    cons = cons.withColumn("kind", kind).withColumn(
        "cid", _cid(F.col("attribute_name"), op, v)
    )
    defs = cons.select("cid", "kind", "attribute_name", "comparison_operator", "attribute_value").distinct()

    # Machines of each distinct value, then of each distinct constraint.
    values = _bitmaps(attrs, "attribute_name", "attribute_value")
    matched = ["cid", "bucket", "bitmap"]
    eq = defs.filter(F.col("kind").isin("pos_eq", "neg_eq")).join(
        values, ["attribute_name", "attribute_value"]
    ).select(*matched)
    has = defs.filter(F.col("kind").isin("neg_has", "pos_has")).join(
        values.drop("attribute_value"), "attribute_name"
    ).select(*matched)
    a, v = (F.when(F.col(c).rlike(INTEGER_TEXT), F.col(c)) for c in ("a", "attribute_value"))
    cmp = (
        defs.filter(F.col("kind") == "pos_cmp")
        .join(values.withColumnRenamed("attribute_value", "a"), "attribute_name")
        .filter(
            ((F.col("comparison_operator") == 2) & integer_less(a, v))
            | ((F.col("comparison_operator") == 3) & integer_less(v, a))
        )
        .select(*matched)
    )
    universe = _bitmaps(indexed.select(F.lit(UNIVERSE).alias("cid"), "idx"), "cid")
    bitmaps = eq.unionByName(has).unionByName(cmp).groupBy("cid", "bucket").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap")
    ).unionByName(universe)

    # Tasks grouped by their set of constraints; each set is solved once.
    per_task = cons.groupBy(*TASK).agg(
        F.count(F.lit(1)).alias("n_constraints"),
        F.array_sort(F.collect_set(F.struct("cid", "kind"))).alias("sig"),
    )
    admitting = F.filter("sig", lambda m: m["kind"].startswith("pos") | (m["kind"] == "never"))
    # Every set also admits from the universe of live machines, hence + 1.
    sigs = per_task.select("sig").distinct().withColumn("n_pos", F.size(admitting) + 1)
    members = sigs.select("sig", "n_pos", F.explode("sig").alias("m")).select(
        "sig", "n_pos", F.col("m.cid").alias("cid"), F.col("m.kind").alias("kind")
    )
    members = members.unionByName(
        sigs.select("sig", "n_pos", F.lit(UNIVERSE).alias("cid"), F.lit("pos_all").alias("kind"))
    )
    joined = members.join(bitmaps, "cid")
    positive = F.col("kind").startswith("pos")
    per_bucket = joined.groupBy("sig", "n_pos", "bucket").agg(
        F.count(F.when(positive, F.lit(1))).alias("n_pos_rows"),
        F.bitmap_and_agg(F.when(positive, F.col("bitmap"))).alias("admit"),
        F.bitmap_or_agg(F.when(~positive, F.col("bitmap"))).alias("reject"),
    )
    complete = per_bucket.filter(F.col("n_pos_rows") == F.col("n_pos"))
    # admit AND reject, as an AND-aggregate over the two bitmaps.
    both = complete.select(
        "sig", "bucket", "admit", F.explode(F.array("admit", "reject")).alias("b")
    ).filter(F.col("b").isNotNull()).groupBy("sig", "bucket").agg(
        F.first("admit").alias("admit"),
        F.count(F.lit(1)).alias("_k"),
        F.bitmap_and_agg("b").alias("overlap"),
    )
    counts = both.select(
        "sig",
        (
            F.bitmap_count("admit")
            - F.when(F.col("_k") == 2, F.bitmap_count("overlap")).otherwise(F.lit(0))
        ).alias("n"),
    ).groupBy("sig").agg(F.sum("n").alias("n_eligible"))
    return per_task.join(counts, "sig", "left").select(
        *TASK, "n_constraints", F.coalesce(F.col("n_eligible"), F.lit(0)).cast("bigint").alias("n_eligible")
    )


def constraint_eligible_machines_query(spark: SparkSession, root: str) -> DataFrame:
    return eligible_machines(
        task_constraints(spark, root), machine_events(spark, root), machine_attributes(spark, root)
    )


# DuckDB statement of the same result by testing every task against every live machine.
CONSTRAINT_ELIGIBLE_MACHINES_SQL = """
WITH me AS (SELECT DISTINCT * FROM machine_events),
lastev AS (
  SELECT machine_id, arg_max(event_type, (time, event_type)) AS et FROM me GROUP BY machine_id),
live AS (SELECT machine_id FROM lastev WHERE et IN (0, 2)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name
     ORDER BY time DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM machine_attributes)),
cur AS (SELECT machine_id, attribute_name, attribute_value FROM ranked WHERE rn = 1 AND NOT attribute_deleted),
c AS (SELECT DISTINCT job_id, task_index, attribute_name, comparison_operator, attribute_value FROM task_constraints),
tasks AS (SELECT job_id, task_index, count(*) AS n_constraints FROM c GROUP BY ALL),
pairs AS (
  SELECT c.job_id, c.task_index, l.machine_id,
    bool_and(coalesce(CASE
      WHEN c.comparison_operator = 0 THEN (c.attribute_value IS NULL AND a.attribute_name IS NULL)
                                         OR (a.attribute_name IS NOT NULL AND a.attribute_value = c.attribute_value)
      WHEN c.comparison_operator = 1 AND c.attribute_value IS NULL THEN a.attribute_name IS NOT NULL
      WHEN c.comparison_operator = 1 THEN a.attribute_name IS NULL OR a.attribute_value IS NULL OR a.attribute_value <> c.attribute_value
      WHEN c.comparison_operator IN (2, 3) THEN coalesce(
             regexp_full_match(a.attribute_value, '-?[0-9]+') AND regexp_full_match(c.attribute_value, '-?[0-9]+')
             AND CASE WHEN c.comparison_operator = 2
                      THEN TRY_CAST(a.attribute_value AS BIGINT) < TRY_CAST(c.attribute_value AS BIGINT)
                      ELSE TRY_CAST(a.attribute_value AS BIGINT) > TRY_CAST(c.attribute_value AS BIGINT) END, false)
      ELSE false END, false)) AS ok
  FROM c CROSS JOIN live l
  LEFT JOIN cur a ON a.machine_id = l.machine_id AND a.attribute_name = c.attribute_name
  GROUP BY ALL)
SELECT t.job_id, t.task_index, t.n_constraints, coalesce(count(p.machine_id) FILTER (WHERE p.ok), 0) AS n_eligible
FROM tasks t LEFT JOIN pairs p USING (job_id, task_index) GROUP BY ALL
"""
