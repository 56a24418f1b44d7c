"""How the tasks running at one moment could be packed onto few machines.

Tasks and machines are dealt into groups, and each group packs its own tasks,
the largest first, so no task of the job sees all of them.  What remains is a
matter between groups: machines whose tasks fit into another machine's free room
are emptied, and tasks that their own group had no room for go where there is
some.  That needs only each machine's load, a table as long as the cluster has
machines, and the tasks that still fit somewhere, a limited number at a time
until none does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracescope.operators.rows import latest
from tracescope.operators.staging import staged
from tracescope.plans.jobs import task_events
from tracescope.plans.machines import machine_events, machine_state
from tracescope.plans.usage import TASK

MOMENT = 1_000_000_000_000
MACHINES_PER_GROUP = 64
TASKS_PER_ROUND = 10_000
_UNIT = 1e-12  # whole units add up without rounding


def _units(amount: Column) -> Column:
    return F.round(F.least(amount, F.lit(1e6)) / F.lit(_UNIT)).cast("long")


def running_tasks(events: DataFrame, moment: int) -> DataFrame:
    """Tasks running at ``moment`` with their latest known requests, 0 where there is none or it is negative."""
    last = events.filter(F.col("time") <= moment).groupBy(*TASK).agg(
        latest("time", F.col("event_type").isin(1, 8).alias("running")).alias("_last"),
        *[latest("time", c, where=F.col(c).isNotNull()).alias(f"_{c}") for c in ("cpu_request", "memory_request")],
    )
    return last.filter("_last.running").select(
        *TASK, *[F.greatest(F.coalesce(F.col(f"_{c}")[c], F.lit(0.0)), F.lit(0.0)).alias(c) for c in ("cpu_request", "memory_request")]
    )


class Cluster:
    """Free room and load of every machine, in (CPU, memory) units.

    The tasks on a machine form a bin.  When a machine is emptied, its bin joins that of another one.
    """

    def __init__(self, capacity: np.ndarray):
        self.free = capacity.copy()
        self.load = np.zeros_like(capacity)
        self.bins = np.full(len(capacity), -1)  # the bin on each machine, -1 while unused
        self.joined: list[int] = []  # the bin that each bin joined, or itself

    def put(self, machine: int, size: np.ndarray) -> int:
        """Add a load to a machine and return its bin."""
        if self.bins[machine] < 0:
            self.bins[machine] = len(self.joined)
            self.joined.append(len(self.joined))
        self.free[machine] -= size
        self.load[machine] += size
        return int(self.bins[machine])

    def place(self, size: np.ndarray) -> int | None:
        """Put a task on the fullest used machine with room for it, else on the largest unused one; None if there is none."""
        fits = (self.free >= size).all(axis=1)
        used = np.flatnonzero(fits & (self.bins >= 0))
        if len(used):
            return self.put(used[self.free[used].sum(axis=1).argmin()], size)
        unused = np.flatnonzero(fits)
        return self.put(unused[self.free[unused].sum(axis=1).argmax()], size) if len(unused) else None

    def empty_machines(self) -> None:
        """Move all tasks of a machine to another used one wherever they fit.

        Room only shrinks and loads only grow meanwhile, so a machine that can't be emptied at its turn can't be later.
        """
        used = np.flatnonzero(self.bins >= 0)
        for machine in used[np.argsort(self.load[used].sum(axis=1), kind="stable")]:
            fits = (self.free >= self.load[machine]).all(axis=1) & (self.bins >= 0)
            fits[machine] = False
            others = np.flatnonzero(fits)
            if len(others):
                target = others[self.free[others].sum(axis=1).argmin()]
                self.joined[self.bins[machine]] = self.put(target, self.load[machine])
                self.free[machine] += self.load[machine]
                self.load[machine] = 0
                self.bins[machine] = -1

    def machine_of_bins(self) -> np.ndarray:
        """The machine on which each bin's tasks are now."""
        machines = np.full(len(self.joined), -1)
        machines[self.bins[self.bins >= 0]] = np.flatnonzero(self.bins >= 0)
        # A bin may join one that is older or newer than itself.
        roots = np.array(self.joined, dtype=np.int64)
        while len(roots) and (roots[roots] != roots).any():
            roots = roots[roots]
        return machines[roots]


def _pack(tasks: pd.DataFrame, machines: pd.DataFrame) -> pd.DataFrame:
    """First fit, the largest tasks and machines first; ``machine`` is NULL where a task finds no room."""
    tasks = tasks.assign(_size=tasks[["cpu", "memory"]].max(axis=1)).sort_values(["_size", *TASK], ascending=False)
    machines = machines.sort_values(["cpu", "memory", "machine"], ascending=False)
    free, places = machines[["cpu", "memory"]].to_numpy(), []
    for size in tasks[["cpu", "memory"]].to_numpy():
        fits = (free >= size).all(axis=1)
        at = int(fits.argmax()) if len(fits) else 0
        if len(fits) and fits[at]:
            free[at] -= size
            places.append(machines["machine"].iat[at])
        else:
            places.append(None)
    return tasks.assign(machine=pd.array(places, dtype="Int64"))[[*TASK, "cpu_request", "memory_request", "cpu", "memory", "machine"]]


def _has_room(free: np.ndarray):
    """Whether any machine has room for a task: of those with enough CPU, the one with most memory decides."""
    by_cpu = free[np.argsort(-free[:, 0])]
    cpu, memory = -by_cpu[:, 0], np.append(-1, np.maximum.accumulate(by_cpu[:, 1]))

    @F.pandas_udf("boolean")
    def has_room(c: pd.Series, m: pd.Series) -> pd.Series:
        return pd.Series(memory[np.searchsorted(cpu, -c.to_numpy(), "right")] >= m.to_numpy())

    return has_room("cpu", "memory")


def consolidation_plan(
    tasks: DataFrame, machines: DataFrame, machines_per_group: int = MACHINES_PER_GROUP, tasks_per_round: int = TASKS_PER_ROUND
) -> DataFrame:
    """One row per task with the machine planned for it, NULL if no machine has room for it.

    ``tasks`` have job_id, task_index, cpu_request and memory_request, ``machines`` have machine_id, cpus and memory.
    Requests never exceed a machine's capacity.  Of two machines in use, neither's tasks would all fit into the
    other's free room.  The driver holds one row per machine and ``tasks_per_round`` tasks.
    """
    spark = tasks.sparkSession
    cluster_rows = machines.select("machine_id", _units(F.col("cpus")).alias("cpu"), _units(F.col("memory")).alias("memory")).toPandas()
    cluster_rows = cluster_rows.sort_values(["cpu", "memory", "machine_id"], ascending=False, ignore_index=True)
    if cluster_rows.empty:
        return tasks.withColumn("machine_id", F.lit(None).cast("long"))
    groups = -(-len(cluster_rows) // machines_per_group)
    dealt = cluster_rows.assign(machine=cluster_rows.index, part=cluster_rows.index % groups)[["part", "machine", "cpu", "memory"]]
    sized = tasks.select(
        *TASK, "cpu_request", "memory_request", _units(F.col("cpu_request")).alias("cpu"), _units(F.col("memory_request")).alias("memory"),
        F.pmod(F.xxhash64(*TASK), F.lit(groups)).alias("part"),
    )
    schema = "job_id long, task_index long, cpu_request double, memory_request double, cpu long, memory long, machine long"
    by_part = spark.createDataFrame(dealt, "part long, machine long, cpu long, memory long").groupBy("part")
    packed = staged(sized.groupBy("part").cogroup(by_part).applyInPandas(_pack, schema), "packed-tasks")

    cluster = Cluster(cluster_rows[["cpu", "memory"]].to_numpy(np.int64))
    loads = packed.filter("machine IS NOT NULL").groupBy("machine").agg(F.sum("cpu"), F.sum("memory")).collect()
    first_bins = [(machine, cluster.put(machine, np.array(load, np.int64))) for machine, *load in loads]
    cluster.empty_machines()

    # Tasks without room in their own group.
    placed = [packed.join(spark.createDataFrame(first_bins, "machine long, bin long"), "machine").select(*TASK, "cpu_request", "memory_request", "bin")]
    waiting = packed.filter("machine IS NULL").drop("machine")
    while True:
        largest = waiting.filter(_has_room(cluster.free)).orderBy(F.desc(F.greatest("cpu", "memory")), *TASK).limit(tasks_per_round).collect()
        if not largest:
            break
        found = [(r.job_id, r.task_index, cluster.place(np.array([r.cpu, r.memory]))) for r in largest]
        cluster.empty_machines()
        bins = spark.createDataFrame([f for f in found if f[2] is not None], "job_id long, task_index long, bin long")
        placed.append(waiting.join(bins, TASK).select(*TASK, "cpu_request", "memory_request", "bin"))
        waiting = staged(waiting.join(bins, TASK, "left_anti"), "waiting-tasks")

    ids = cluster_rows["machine_id"].to_numpy()
    homes = [(i, int(ids[m])) for i, m in enumerate(cluster.machine_of_bins())]
    plan = placed[0]
    for more in placed[1:]:
        plan = plan.union(more)
    plan = plan.join(spark.createDataFrame(homes, "bin long, machine_id long"), "bin").drop("bin")
    return plan.union(waiting.select(*TASK, "cpu_request", "memory_request", F.lit(None).cast("long")))


def consolidation_plan_query(spark: SparkSession, root: str) -> DataFrame:
    """The plan for the tasks and machines of one moment in the middle of the trace."""
    machines = machine_state(machine_events(spark, root).filter(F.col("time") <= MOMENT))
    usable = machines.filter("is_live AND cpus IS NOT NULL AND memory IS NOT NULL")
    return consolidation_plan(running_tasks(task_events(spark, root), MOMENT), usable)
