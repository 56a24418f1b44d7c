"""Measured time, waiting tasks and ship names over small hand-made rows whose results are worked out by hand."""

import random

from tracescope.catalog import TASK_EVENTS
from tracescope.plans.coverage import measurement_coverage
from tracescope.plans.ship_names import ship_name_suggestions
from tracescope.streaming.trace_streams import stuck_alerts, stuck_tasks

START, END, MINUTE = 600_000_000, 2_506_200_000_000, 60_000_000


def test_running_time_that_was_measured(spark):
    events = [
        (0, 1, 0, 1), (START + 100, 1, 0, 4),  # running since before the trace
        (START + 200, 1, 0, 0), (START + 200, 1, 0, 1), (START + 300, 1, 0, 2),  # placed in the moment of its submission
        (START + 50, 1, 1, 1), (START + 50, 1, 1, 1), (START + 60, 1, 1, 8), (START + 70, 1, 1, 5),
        (END - 10, 2, 0, 1),  # runs on after the trace
        (START, 3, 0, 0),  # never runs
    ]
    usage = [
        (START - 50, START + 40, 1, 0), (START + 20, START + 60, 1, 0), (START + 20, START + 60, 1, 0),  # overlap: 60
        (START + 90, START + 210, 1, 0),  # 10 before the end, 100 astray, 10 after
        (END - 5, END + 5, 2, 0), (START + 9, START + 9, 4, 0), (START + 9, START + 5, 4, 0), (START, START + 7, 5, 0),
    ]
    found = measurement_coverage(
        spark.createDataFrame(events, "time long, job_id long, task_index long, event_type long"),
        spark.createDataFrame(usage, "start_time long, end_time long, job_id long, task_index long"),
    )
    assert {r.job_id: tuple(r)[1:] for r in found.collect()} == {
        1: (220, 80, 100, 80 / 220), 2: (10, 5, 0, 0.5), 3: (0, 0, 0, None), 4: (0, 0, 0, None), 5: (0, 0, 7, None),
    }


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_ship_names_one_letter_apart(spark):
    rng = random.Random(5)
    names = {"".join(rng.choice("abAé ") for _ in range(rng.randint(1, 5))): rng.randint(1, 4) for _ in range(150)}
    rows = [(name, i) for name, n in names.items() for i in range(n)]
    found = ship_name_suggestions(spark.createDataFrame(rows + rows[:9] + [(None, 1)], "ship_name string, rec_id long")).collect()

    def form(name):
        return name.replace(" ", "").replace("A", "a")

    expected = {}
    for name, n in names.items():
        other = min((m for m in names if edits(form(name), form(m)) <= 1), key=lambda m: (-names[m], m.encode()))
        expected[name] = (n, other, names[other])
    assert {r.ship_name: tuple(r)[1:] for r in found} == expected


def write_events(spark, folder, rows):
    made = [{"time": START + minute * MINUTE, "job_id": job, "task_index": 0, "event_type": kind} for minute, job, kind in rows]
    spark.createDataFrame(made, TASK_EVENTS.schema).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_come_while_the_stream_runs_and_late_rows_withdraw_them(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / name) for name in ("events", "out", "checkpoint"))

    def arrive(*rows):
        write_events(spark, folder, rows)
        final = stuck_tasks(spark, folder, out, checkpoint)
        alerts = {r.job_id: r.resolved_time and (r.resolved_time - START) // MINUTE for r in stuck_alerts(spark, out).collect()}
        return alerts, {r.job_id for r in final.collect()}

    assert arrive((0, 1, 0), (0, 2, 0), (5, 3, 0)) == ({}, {1, 2, 3})
    assert arrive((11, 9, 1)) == ({1: None, 2: None}, {1, 2, 3})  # time went on without news of them
    assert arrive((12, 1, 1), (8, 2, 1), (8, 2, 1)) == ({1: 12}, {1, 3})  # the second was placed in time
    assert arrive((10, 1, 5), (16, 4, 0), (16, 4, 4)) == ({3: None}, {3, 4})  # an end in the moment of submission ends no wait
    assert arrive((15, 3, 1), (40, 4, 1)) == ({4: 40}, {4})  # exactly the limit isn't too long


def test_order_of_arrival_does_not_change_the_stuck_tasks(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.randint(0, 60), rng.randint(1, 12), rng.choice([0, 0, 1, 2, 5, 8])) for _ in range(120)]
    results = []
    for run in range(2):
        folder = str(tmp_path / f"events{run}")
        rng.shuffle(rows)
        for i in range(0, 120, 40):
            write_events(spark, folder, rows[i:i + 40])
        done = stuck_tasks(spark, folder, f"{folder}-out", f"{folder}-progress", files_per_batch=1)
        results.append(sorted(((r.job_id, r.submit_time, r.resolved_time) for r in done.collect()), key=str))
    expected = set()
    for t, job, kind in rows:
        if kind == 0:
            ends = [u for u, j, k in rows if j == job and (k == 1 and u >= t or k in (2, 5) and u > t)]
            if not ends or min(ends) - t > 10:
                expected.add((job, START + t * MINUTE, START + min(ends) * MINUTE if ends else None))
    assert results[0] == results[1] == sorted(expected, key=str)
