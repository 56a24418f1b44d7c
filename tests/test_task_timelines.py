"""Reports that relate tasks and machines in time, over small hand-made rows whose results are worked out by hand."""

import datetime
import math

import numpy as np
import pytest

from tracescope.plans import backlog, constraints, contention, forecast, graph, voyages

START, END, HOUR = 600_000_000, 2_506_200_000_000, 3_600_000_000
EVENT = "time long, job_id long, task_index long, machine_id long, event_type long, priority long, cpu_request double"


def events(spark, rows):
    """(time after the start, job, event type, and by keyword) as task events, each row twice."""
    made = [(START + t, job, 0, more.get("machine", 1), kind, more.get("priority"), more.get("cpu")) for t, job, kind, more in rows]
    return spark.createDataFrame(made + made, EVENT)


def usage(spark, rows):
    schema = "start_time long, end_time long, job_id long, task_index long, machine_id long, cycles_per_instruction double, cpu_rate double"
    return spark.createDataFrame(rows + rows[:1], schema)


def test_neighbours_count_for_their_share_of_a_window(spark):
    edge = HOUR  # windows are cut at full hours
    rows = [
        (edge - 100, edge + 100, 1, 0, 7, 2.0, 0.5),
        (edge - 50, edge + 50, 1, 1, 7, None, 0.4),  # half the window, another task of the same job
        (edge + 50, edge + 250, 2, 0, 7, 3.0, 0.8),  # a quarter
        (edge - 100, edge + 100, 2, 0, 7, None, None),  # no rate: adds nothing
        (edge - 100, edge, 1, 0, 7, None, 9.0),  # the task's own
        (edge - 100, edge + 100, 3, 0, 8, 1.0, 0.7),  # another machine
        (edge, edge, 4, 0, 8, 1.0, 0.7),  # no length
    ]
    loads = {(r.job_id, r.start_time): r.neighbour_cpu for r in contention.neighbour_load(usage(spark, rows)).collect()}
    assert loads == {(1, edge - 100): pytest.approx(0.4), (2, edge + 50): pytest.approx(0.125), (3, edge - 100): 0.0}


def test_correlation_of_cpi_and_load(spark):
    rows = []
    for i in range(6):
        rows += [(i * 100, i * 100 + 100, 1, 0, 7, 1.0 + i, 0.1), (i * 100, i * 100 + 100, 2, 0, 7, 1.5, 0.3 * i), (i * 100, i * 100 + 100, 3, 0, 9, float(i), 1.0)]
    found = {r.job_id: tuple(r)[1:] for r in contention.cpi_interference(usage(spark, rows)).collect()}
    assert found[1] == (6, pytest.approx(0.75), pytest.approx(1.0))
    assert found[2] == (6, pytest.approx(0.1), None) and found[3] == (6, 0.0, None)
    assert contention.cpi_interference(usage(spark, rows).filter("job_id = 0")).count() == 0


def test_the_nearest_placement_of_a_higher_priority(spark):
    rows = [
        (1000, 1, 2, {"priority": 2}),
        (1000, 1, 2, {"priority": 1}),  # the largest priority counts
        (990, 2, 1, {"priority": 2}),  # not higher
        (995, 1, 1, {"priority": 9}),  # its own placements, before and after
        (1001, 1, 1, {"priority": 9}),
        (980, 3, 1, {"priority": 9}),
        (1020, 4, 1, {"priority": 5}),  # as near, but later
        (980, 5, 1, {"priority": 9}),  # as near and as early, but a larger job
        (999, 6, 1, {"priority": 9, "machine": 2}),
        (5000, 7, 2, {"priority": 9}),  # nothing is higher
        (5000, 8, 2, {"priority": 1, "machine": None}),
        (5000, 9, 2, {}),
    ]
    found = {r.job_id: tuple(r)[2:] for r in contention.eviction_preemptors(events(spark, rows)).collect()}
    assert found == {
        1: (START + 1000, 1, 2, 3, 0, 9, -20),
        7: (START + 5000, 1, 9, None, None, None, None),
        8: (START + 5000, None, 1, None, None, None, None),
        9: (START + 5000, 1, None, None, None, None, None),
    }


def test_backlog_at_full_hours(spark):
    rows = [
        (0, 1, 0, {"cpu": 0.5}),
        (1, 1, 1, {"cpu": 0.25}),
        (3 * HOUR, 1, 2, {}),
        (3 * HOUR, 1, 0, {}),  # evicted and waiting again
        (3 * HOUR + 5, 1, 4, {}),
        (HOUR, 2, 1, {}),  # runs to the end, its request only known later
        (2 * HOUR - 1, 2, 8, {"cpu": 0.125}),
        (5 * HOUR + 1, 3, 0, {}),  # comes and goes between two hours
        (5 * HOUR + 2, 3, 3, {}),
        (-START, 4, 7, {}),
    ]
    found = backlog.task_backlog_timeline(events(spark, rows)).orderBy("hour").collect()
    assert [r.hour for r in found] == list(range(697))
    assert [tuple(r)[1:] for r in found[:6]] == [(2, 0, 0.0), (1, 2, 0.25), (1, 2, 0.375), (2, 1, 0.125), (1, 1, 0.125), (1, 1, 0.125)]
    assert tuple(found[-1])[1:] == (1, 1, 0.125)
    assert {tuple(r)[1:] for r in backlog.task_backlog_timeline(events(spark, rows).limit(0)).collect()} == {(0, 0, 0.0)}


def test_next_submission(spark):
    rows = [(5, 1, 2, {}), (5, 1, 3, {"machine": None}), (9, 1, 6, {}), (9, 1, 0, {}), (12, 1, 3, {}), (3, 1, 0, {}), (20, 2, 0, {}), (6, 1, 4, {})]
    found = {(r.end_time - START, r.end_event_type, r.delay_us) for r in backlog.task_resubmission_delay(events(spark, rows)).collect()}
    assert found == {(5, 2, 4), (5, 3, 4), (9, 6, 0), (12, 3, None)}


def test_survival_counts_open_runs_as_at_risk(spark):
    minute = 60_000_000
    rows = [(0, 1, 1, {"priority": 1}), (2 * minute + 1, 1, 4, {}), (0, 2, 1, {"priority": 1}), (3 * minute, 2, 1, {"priority": 1}), (9 * minute, 2, 2, {})]
    rows += [(0, 3, 1, {"priority": 1}), (0, 4, 1, {}), (5 * minute, 4, 3, {})]
    found = {tuple(r)[:4]: r.survival for r in backlog.task_survival(events(spark, rows)).collect()}
    assert found == {(1, 2, 4, 1): pytest.approx(0.75), (1, 6, 2, 1): pytest.approx(0.375), (None, 5, 1, 1): 0.0}


def test_forecast_ignores_the_hours_it_forecasts(spark):
    rows = [(START + h * HOUR, START + (h + 1) * HOUR, 1, 0, 7, None, 2 + math.sin(h * math.pi / 12)) for h in range(696)]
    schema = "start_time long, end_time long, job_id long, task_index long, machine_id long, cycles_per_instruction double, cpu_rate double, canonical_memory_usage double"
    table = spark.createDataFrame([(*r, None) for r in rows], schema)
    found = forecast.cluster_load_forecast(table).collect()
    assert [r.hour for r in found] == list(range(672, 696))
    assert all(abs(r.forecast - r.avg_cpu) < 0.05 for r in found)
    without = forecast.cluster_load_forecast(table.filter(f"start_time < {START + 672 * HOUR}")).collect()
    assert [r.forecast for r in without] == pytest.approx([r.forecast for r in found]) and {r.avg_cpu for r in without} == {0.0}
    assert forecast.seasonal_forecast(np.zeros(672), 24).tolist() == [0.0] * 24


def test_constraint_operators(spark):
    """Each operator against a machine without the attribute, with a NULL one, and with the values 5 and 7."""
    alive = spark.createDataFrame([(0, m, 0, "p", 1.0, 1.0) for m in range(4)], "time long, machine_id long, event_type long, platform_id string, cpus double, memory double")
    attributes = spark.createDataFrame([(0, 1, "a", None, False), (0, 2, "a", "5", False), (0, 3, "a", "7", False)], "time long, machine_id long, attribute_name string, attribute_value string, attribute_deleted boolean")
    wanted = {(0, None): 1, (0, "5"): 1, (0, "6"): 0, (1, None): 3, (1, "5"): 3, (1, "6"): 4, (2, None): 0, (2, "7"): 1, (3, None): 0, (3, "5"): 1, (3, "x"): 0}
    asked = spark.createDataFrame([(i, 0, "a", op, v) for i, (op, v) in enumerate(wanted)], "job_id long, task_index long, attribute_name string, comparison_operator long, attribute_value string")
    found = {r.job_id: r.n_eligible for r in constraints.eligible_machines(asked, alive, attributes).collect()}
    assert found == dict(enumerate(wanted.values()))


def test_long_chain_of_jobs(spark):
    edges = spark.createDataFrame([(j, m) for m in range(300) for j in (m, m + 1)] + [(900, 900), (901, 901), (902, 901)], "job_id long, machine_id long")
    found = {(r.component, r.component_jobs): r.n for r in graph.connected_job_components(edges).groupBy("component", "component_jobs").agg({"*": "count"}).toDF("component", "component_jobs", "n").collect()}
    assert found == {(0, 301): 301, (900, 1): 1, (901, 2): 2}


def test_voyages_and_winds(spark):
    schema = "rec_id long, ship_name string, year int, month int, day int, latitude double, longitude double, wind_direction string, wind_force int"
    rows = [
        (1, "A", 1790, 1, 31, 0.0, 179.0, "N", 4),
        (2, "A", 1790, 3, 2, 0.0, -179.0, "S", None),  # 30 days later, over the date line
        (None, "A", 1790, 3, 2, 90.0, 180.0, "S", 2),
        (3, "A", 1790, 4, 2, 90.0, 180.0, "N", 3),  # 31 days later
        (4, "A", 1790, 2, 30, 1.0, 1.0, None, None),  # no such day
        (5, None, 1790, 1, 1, -0.5, -180.0, "b", 1),
        (6, "A", 1790, 1, 1, 91.0, 1.0, "b", 1),
    ]
    table = spark.createDataFrame(rows + rows, schema)
    found = {tuple(r)[1:5]: r.distance_km for r in voyages.ship_voyages(table).collect()}
    degree, day = math.radians(1) * 6371, datetime.date
    assert found == {(day(1790, 1, 31), day(1790, 3, 2), 31, 3): pytest.approx(92 * degree), (day(1790, 4, 2), day(1790, 4, 2), 1, 1): 0.0}
    winds = {tuple(r)[:3]: tuple(r)[3:] for r in voyages.wind_climatology(table).collect()}
    assert winds == {
        (0, 175, 1): (1, 4.0, "N"), (0, -180, 3): (1, None, "S"), (85, -180, 3): (1, 2.0, "S"), (85, -180, 4): (1, 3.0, "N"),
        (0, 0, 2): (1, None, None), (-5, -180, 1): (1, 1.0, "b"),
    }
