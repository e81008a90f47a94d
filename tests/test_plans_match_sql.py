"""Check that every plan with a reference SQL statement matches its result on realistic and edge-case tables.

A plan's statement is the constant with the plan's upper-cased name in the sibling ``_sql`` module.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from skyledger.operators import skew
from skyledger.plans.catalogue import get_all_plans
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.comparison import assert_tables_equal, run_sql

PLANS = get_all_plans()
STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if find_spec(f"{plan.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def tables(request, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "realistic"
        else EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("awkward"))
    )


def assert_valid_ids(result: pa.Table, tables_dir: str) -> None:
    """Assert that stored ids are preserved and each inserted row has a unique id greater than any stored id."""
    rows = [row for row in result.to_pylist() if row.get("action") != "rejected"]
    inserted_rows = [row for row in rows if row.get("stored_id") is None]
    id_source_pairs = {
        (row["id"], row.get("inserted_by", index))
        for index, row in enumerate(inserted_rows)
    }
    assert (
        len(id_source_pairs)
        == len(dict(id_source_pairs))
        == len({source for _, source in id_source_pairs})
    )
    assert None not in dict(id_source_pairs)
    if "stored_id" in result.column_names:
        max_stored_id = run_sql("SELECT max(id) FROM observations", tables_dir)[0][
            0
        ].as_py()
        assert all(row["id"] > max_stored_id for row in inserted_rows)
        assert all(row["stored_id"] in (None, row["id"]) for row in rows)


class TestEveryPlan:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tables):
        """Run the selected plans concurrently, since a single plan leaves most cores idle on tables this small."""
        selected_names = {
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        }
        pool = ThreadPoolExecutor(4)
        yield {
            name: pool.submit(lambda plan: plan(spark, tables).toArrow(), PLANS[name])
            for name in STATEMENTS
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_sql(self, results, tables, name):
        actual = results[name].result()
        expected = run_sql(STATEMENTS[name], tables)
        if "id" in actual.column_names and "id" not in expected.column_names:
            assert_valid_ids(actual, tables)
            actual = actual.drop_columns("id")
        assert expected.num_rows, "these tables give the plan nothing to find"
        assert_tables_equal(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensors",
        "location_versions",
        "observation_versions",
        "temperature_anomalies",
    ],
)
def test_large_group_skew_handling_matches_sql(spark, tables, monkeypatch, name):
    monkeypatch.setattr(skew, "LARGE_GROUP_ROWS", 1)
    assert_tables_equal(
        PLANS[name](spark, tables).toArrow(), run_sql(STATEMENTS[name], tables)
    )
