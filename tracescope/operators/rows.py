"""Row-level building blocks shared by the trace reports.

"Latest row" logic is expressed as ``max`` over a struct whose first field
is the time: it is an ordinary aggregate with a map-side partial step, so
a key holding a large share of the rows never lands whole in one task the
way a window sort would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracescope.catalog import TRACE_END, TRACE_START


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (NULLs equal to NULLs)."""
    return df.distinct()


def in_trace(c: Column | str) -> Column:
    """Time inside the trace window (0 and the after-trace marker are outside)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(TRACE_START, TRACE_END)


def latest(*fields: Column | str, where: Column | None = None) -> Column:
    """Aggregate: the largest struct of ``fields`` (first field the time), i.e. the
    latest row, ties broken by the later fields; optionally only rows matching ``where``."""
    s = F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields])
    return F.max(s if where is None else F.when(where, s))


def earliest(*fields: Column | str, where: Column | None = None) -> Column:
    """Aggregate: the smallest struct of ``fields``; see :func:`latest`."""
    s = F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields])
    return F.min(s if where is None else F.when(where, s))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def cpu_seconds(rate: str = "cpu_rate", start: str = "start_time", end: str = "end_time") -> Column:
    """CPU-seconds of a usage window: rate times window length in seconds."""
    return F.col(rate) * (F.col(end) - F.col(start)) / F.lit(1_000_000.0)
