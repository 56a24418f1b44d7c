"""Checks of raw trace lines: hand-made lines with the verdict that each must get, and the size of the generated code."""

import pytest
from pyspark.sql import functions as F

from tracescope.catalog import TRACE_TABLES
from tracescope.ingest.trace import checked_lines

MAX_COMPILED_BYTES = 8000  # the JVM interprets larger methods


def _checked(spark, lines, table):
    rows = [("file:/in/t/part-00000-of-00001.csv.gz", 0, i, line) for i, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "_uri string, _block long, _seq long, line string")
    return checked_lines(raw, TRACE_TABLES[table])


# Made-up lines of machine_events: time, machine, event type, platform, cpus, memory.
LINES = {
    "0,5,0,p,0.5,1e-2": None,
    "0,5,0,,,": None,
    "0,5,0,p,0.5,.5\r": None,
    "9223372036854775807,-5,0,p,+1.,0": None,
    "": None,
    "\r": None,
    "9223372036854775808,5,0,p,0.5,0.5": "value does not fit its format",
    "0,5,0,p,1e999,0.5": "value does not fit its format",
    "0,5,0,p,NaN,0.5": "value does not fit its format",
    "0,+5,0,p,0.5,0.5": "value does not fit its format",
    "0, 5,0,p,0.5,0.5": "value does not fit its format",
    "0,5,0,p,0.5,0.5\r\r": "value does not fit its format",
    "0,5,0,p,0.5d,0.5": "value does not fit its format",
    ",5,0,p,0.5,0.5": "missing mandatory field",
    ",5,x,p,0.5,0.5": "missing mandatory field",
    "0,5,0,p,0.5": "width 5 != 6",
    '0,5,0,"p,q",0.5,0.5': "width 7 != 6",
}


def test_each_line_gets_its_verdict(spark):
    rows = _checked(spark, list(LINES), "machine_events").orderBy("_seq").collect()
    assert [r.reason for r in rows] == list(LINES.values())
    assert [r._valid for r in rows] == [True] * 4 + [False] * (len(rows) - 4)
    assert [(r.time, r.machine_id, r.platform_id, r.cpus, r.memory) for r in rows[:4]] == [
        (0, 5, "p", 0.5, 0.01), (0, 5, None, None, None), (0, 5, "p", 0.5, 0.5), (2**63 - 1, -5, "p", 1.0, 0.0),
    ]


@pytest.mark.parametrize("table", TRACE_TABLES)
def test_generated_code_is_small_enough_to_be_compiled(spark, table, tmp_path):
    (tmp_path / "lines.txt").write_text("0,1\n")
    text = spark.read.text(str(tmp_path)).select(
        F.lit("f").alias("_uri"), F.lit(0).alias("_block"), F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")
    )
    plan = checked_lines(text, TRACE_TABLES[table])._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < MAX_COMPILED_BYTES
