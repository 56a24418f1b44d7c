"""Packing running tasks onto few machines: the plan must keep its promises, whatever the plan is."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import duckdb
import pytest

from tracescope.catalog import TASK_EVENTS
from tracescope.plans.consolidation import MOMENT, consolidation_plan, consolidation_plan_query, running_tasks

NEAR = 1e-6


def check(rows, machines):
    """``machines``: id -> (cpus, memory)."""
    load, used = defaultdict(lambda: [0.0, 0.0]), set()
    for r in rows:
        if r.machine_id is not None:
            used.add(r.machine_id)
            load[r.machine_id][0] += r.cpu_request
            load[r.machine_id][1] += r.memory_request
    free = {m: (c - load[m][0], g - load[m][1]) for m, (c, g) in machines.items()}
    assert all(min(f) >= -NEAR for f in free.values())
    for size in {(r.cpu_request, r.memory_request) for r in rows if r.machine_id is None}:
        assert not any(size[0] < f[0] - NEAR and size[1] < f[1] - NEAR for f in free.values()), size
    for a, b in itertools.permutations(used, 2):
        assert not (load[a][0] < free[b][0] - NEAR and load[a][1] < free[b][1] - NEAR), (a, b)
    return used


def plan(spark, tasks, machines, **settings):
    made = spark.createDataFrame([(i, 0, *t) for i, t in enumerate(tasks)], "job_id long, task_index long, cpu_request double, memory_request double")
    rows = consolidation_plan(made, spark.createDataFrame([(k, *v) for k, v in machines.items()], "machine_id long, cpus double, memory double"), **settings).collect()
    assert sorted((r.job_id, r.cpu_request, r.memory_request) for r in rows) == [(i, *t) for i, t in enumerate(tasks)]
    return rows


@pytest.mark.parametrize("seed, n_tasks, size", [(1, 40, 0.1), (2, 150, 0.3), (3, 120, 0.9), (4, 90, 0.05)])
def test_random_clusters(spark, seed, n_tasks, size):
    rng = random.Random(seed)
    machines = {100 + i: (rng.choice([0.25, 0.5, 1.0]), rng.choice([0.25, 0.5, 1.0])) for i in range(14)}
    tasks = [(round(rng.random() * size, 3), round(rng.random() * size, 3)) for _ in range(n_tasks)]
    # Small groups and rounds, so that much is settled between groups.
    check(plan(spark, tasks, machines, machines_per_group=2, tasks_per_round=7), machines)


def test_one_machine_is_enough(spark):
    machines = {i: (1.0, 1.0) for i in range(9)}
    assert len(check(plan(spark, [(0.1, 0.1)] * 10, machines, machines_per_group=1), machines)) == 1
    assert len(check(plan(spark, [(0.0, 0.0)] * 10, machines, machines_per_group=1), machines)) == 1


def test_too_large_tasks_and_empty_inputs(spark):
    assert [r.machine_id for r in plan(spark, [(2.0, 0.1), (0.1, float("inf")), (0.5, 0.5)], {7: (1.0, 1.0)})].count(None) == 2
    assert [r.machine_id for r in plan(spark, [(0.5, 0.5)], {})] == [None]
    assert plan(spark, [], {7: (1.0, 1.0)}) == []


def test_running_tasks_and_their_requests(spark):
    def event(time, task, kind, cpu, memory):
        known = {"time": time, "job_id": 1, "task_index": task, "event_type": kind, "cpu_request": cpu, "memory_request": memory}
        return tuple(known.get(f.name) for f in TASK_EVENTS.schema)

    rows = [
        event(10, 0, 0, 0.5, 0.5), event(20, 0, 1, None, 0.2), event(20, 0, 1, None, 0.3),
        event(10, 1, 1, 0.5, 0.5), event(20, 1, 4, 0.5, 0.5),
        event(10, 2, 1, 0.5, None), event(20, 2, 8, -1.0, None), event(31, 2, 4, 0.1, 0.1),
        event(10, 3, 0, 0.5, 0.5),
        event(30, 4, 1, 0.1, 0.1), event(30, 4, 5, 0.1, 0.1),
    ]
    found = running_tasks(spark.createDataFrame(rows, TASK_EVENTS.schema), 30).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0.5, 0.3), (1, 2, 0.0, 0.0), (1, 4, 0.1, 0.1)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_trace(spark, data_dir, tables):
    rows = consolidation_plan_query(spark, f"{data_dir}/{tables}").collect()
    live = duckdb.sql(f"""
        WITH e AS (SELECT * FROM '{data_dir}/{tables}/machine_events.parquet' WHERE time <= {MOMENT})
        SELECT machine_id, arg_max(cpus, (time, cpus)) FILTER (WHERE event_type <> 1 AND cpus IS NOT NULL) AS cpus,
          arg_max(memory, (time, memory)) FILTER (WHERE event_type <> 1 AND memory IS NOT NULL) AS memory
        FROM e GROUP BY machine_id HAVING arg_max(event_type, (time, event_type)) <> 1 AND cpus IS NOT NULL AND memory IS NOT NULL""").fetchall()
    assert rows and check(rows, {m: (c, g) for m, c, g in live})
