"""Every result that DuckDB SQL can state is compared with its Spark plan, row for row."""

import pytest

from adspark.plans import results
from adspark.plans.model import Deliveries, RelationalModel
from adspark.plans.statements import statements
from conftest import data_folder
from sqlcheck import compare

_models = {}


@pytest.fixture(autouse=True)
def shared_model(monkeypatch, spark):
    """Build each folder's relational model once for the whole module."""
    def cached(session, folder):
        if folder not in _models:
            _models[folder] = RelationalModel.read(session, Deliveries.in_folder(folder), materialize_events=True)
        return _models[folder]
    monkeypatch.setattr(results, "_model", cached)


# Jobs that load a whole warehouse first run on one folder only.
JOBS = {"merge_event_backfill", "replay_rejected_events", "apply_cost_corrections"}


@pytest.mark.parametrize("scale, name", [(scale, name) for scale in ("odd", "sf0.01") for name in sorted(statements())
                                         if scale == "odd" or name not in JOBS])
def test_matches_statement(spark, name, scale):
    folder = data_folder(scale)
    problems = compare(getattr(results, name)(spark, folder), folder, statements()[name])
    assert not problems, problems
