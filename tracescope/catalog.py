"""Catalog of the cluster-trace tables and the ship-logbook file.

The six trace tables arrive as headerless, comma-separated, gzip-compressed
shards.  Each field has a declared format (INTEGER, FLOAT, BOOLEAN, or an
opaque hash / union value kept as text) and a mandatory flag.  This module
is the single source of truth for names, Spark types, positions and flags;
readers, validators and quality reports are all derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared formats and the Spark type each one is loaded as.
INTEGER = "INTEGER"
FLOAT = "FLOAT"
BOOLEAN = "BOOLEAN"
TEXT = "TEXT"  # STRING_HASH and STRING_HASH_OR_INTEGER: equality only

SPARK_TYPES = {
    INTEGER: T.LongType(),
    FLOAT: T.DoubleType(),
    BOOLEAN: T.BooleanType(),
    TEXT: T.StringType(),
}

# Trace window, in microseconds.  0 means "before the trace began" and
# the largest 64-bit value means "after it ended".
TRACE_START = 600_000_000
TRACE_END = 2_506_200_000_000
BEFORE_TRACE = 0
AFTER_TRACE = 9_223_372_036_854_775_807
US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000

# Job and task event codes.
SUBMIT, SCHEDULE, EVICT, FAIL, FINISH, KILL, LOST, UPDATE_PENDING, UPDATE_RUNNING = range(9)
END_EVENTS = (FAIL, FINISH, KILL, LOST)
# Machine event codes.
MACHINE_ADD, MACHINE_REMOVE, MACHINE_UPDATE = 0, 1, 2


@dataclass(frozen=True)
class Field:
    name: str
    fmt: str
    mandatory: bool

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.fmt]


@dataclass(frozen=True)
class TraceTable:
    name: str
    fields: tuple[Field, ...]
    sharded: bool

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def mandatory(self) -> list[str]:
        return [f.name for f in self.fields if f.mandatory]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.fields])

    @property
    def string_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, T.StringType(), True) for f in self.fields])


def _table(name: str, sharded: bool, *fields: tuple[str, str, bool]) -> TraceTable:
    return TraceTable(name, tuple(Field(*f) for f in fields), sharded)


# Field lists in catalog order: (column, format, mandatory).
JOB_EVENTS = _table(
    "job_events", True,
    ("time", INTEGER, True),
    ("missing_info", INTEGER, False),
    ("job_id", INTEGER, True),
    ("event_type", INTEGER, True),
    ("user_name", TEXT, False),
    ("scheduling_class", INTEGER, False),
    ("job_name", TEXT, False),
    ("logical_job_name", TEXT, False),
)

TASK_EVENTS = _table(
    "task_events", True,
    ("time", INTEGER, True),
    ("missing_info", INTEGER, False),
    ("job_id", INTEGER, True),
    ("task_index", INTEGER, True),
    ("machine_id", INTEGER, False),
    ("event_type", INTEGER, True),
    ("user_name", TEXT, False),
    ("scheduling_class", INTEGER, False),
    ("priority", INTEGER, True),
    ("cpu_request", FLOAT, False),
    ("memory_request", FLOAT, False),
    ("disk_space_request", FLOAT, False),
    ("different_machines_restriction", BOOLEAN, False),
)

MACHINE_EVENTS = _table(
    "machine_events", False,
    ("time", INTEGER, True),
    ("machine_id", INTEGER, True),
    ("event_type", INTEGER, True),
    ("platform_id", TEXT, False),
    ("cpus", FLOAT, False),
    ("memory", FLOAT, False),
)

MACHINE_ATTRIBUTES = _table(
    "machine_attributes", False,
    ("time", INTEGER, True),
    ("machine_id", INTEGER, True),
    ("attribute_name", TEXT, True),
    ("attribute_value", TEXT, False),
    ("attribute_deleted", BOOLEAN, True),
)

TASK_CONSTRAINTS = _table(
    "task_constraints", True,
    ("time", INTEGER, True),
    ("job_id", INTEGER, True),
    ("task_index", INTEGER, True),
    ("comparison_operator", INTEGER, True),
    ("attribute_name", TEXT, True),
    ("attribute_value", TEXT, False),
)

TASK_USAGE = _table(
    "task_usage", True,
    ("start_time", INTEGER, True),
    ("end_time", INTEGER, True),
    ("job_id", INTEGER, True),
    ("task_index", INTEGER, True),
    ("machine_id", INTEGER, True),
    ("cpu_rate", FLOAT, False),
    ("canonical_memory_usage", FLOAT, False),
    ("assigned_memory_usage", FLOAT, False),
    ("unmapped_page_cache", FLOAT, False),
    ("total_page_cache", FLOAT, False),
    ("maximum_memory_usage", FLOAT, False),
    ("disk_io_time", FLOAT, False),
    ("local_disk_space_usage", FLOAT, False),
    ("maximum_cpu_rate", FLOAT, False),
    ("maximum_disk_io_time", FLOAT, False),
    ("cycles_per_instruction", FLOAT, False),
    ("memory_accesses_per_instruction", FLOAT, False),
    ("sample_portion", FLOAT, False),
    ("aggregation_type", BOOLEAN, False),
    ("sampled_cpu_usage", FLOAT, False),
)

TRACE_TABLES: dict[str, TraceTable] = {
    t.name: t
    for t in (JOB_EVENTS, TASK_EVENTS, MACHINE_EVENTS, MACHINE_ATTRIBUTES, TASK_CONSTRAINTS, TASK_USAGE)
}

# Shard file names: part-NNNNN-of-MMMMM.csv.gz (five digits each).
SHARD_NAME_REGEX = r"part-[0-9]{5}-of-[0-9]{5}\.csv\.gz"
SHARD_NAME_GLOB = "part-[0-9][0-9][0-9][0-9][0-9]-of-[0-9][0-9][0-9][0-9][0-9].csv*"

# Ship logbook: the header marker and the columns of an observation file,
# in header order, with this library's snake_case name and typed kind.
LOGBOOK_MARKER = "RecID"
LOGBOOK_COLUMNS = (
    ("RecID", "rec_id", "bigint"),
    ("ShipName", "ship_name", "text"),
    ("Nationality", "nationality", "text"),
    ("Year", "year", "year"),
    ("Month", "month", "int"),
    ("Day", "day", "int"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("WindDirection", "wind_direction", "text"),
    ("WindForce", "wind_force", "int"),
    ("Remarks", "remarks", "text"),
)
