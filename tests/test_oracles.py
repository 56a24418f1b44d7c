"""Each report against a DuckDB statement of its result over the same tables."""

import importlib
import os

import pytest

from compare import assert_same_rows

MODULES = [
    "tracescope.plans.logbook",
    "tracescope.ingest.logbook",
    "tracescope.plans.profiling",
    "tracescope.plans.quality",
    "tracescope.plans.machines",
    "tracescope.plans.attributes",
    "tracescope.plans.jobs",
    "tracescope.plans.tasks",
    "tracescope.plans.constraints",
    "tracescope.plans.usage",
    "tracescope.plans.reports",
    "tracescope.plans.graph",
    "tracescope.plans.approx",
    "tracescope.plans.contention",
    "tracescope.plans.coverage",
    "tracescope.plans.backlog",
    "tracescope.plans.ship_names",
    "tracescope.plans.voyages",
    "tracescope.streaming.trace_streams",
]


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, f"{name}_query"):
                    yield pytest.param(mod_name, name, id=name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,name", list(_cases()))
def test_matches_duckdb(spark, data_dir, scale, mod_name, name):
    mod = importlib.import_module(mod_name)
    root = os.path.join(data_dir, scale)
    df = getattr(mod, f"{name}_query")(spark, root)
    assert_same_rows(df, getattr(mod, f"{name.upper()}_SQL"), root)
