"""Tests that compare each plan with its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans import discover_plans
from skyledger.plans.expected import load_expected_sql
from tests.comparison import assert_same_rows, run_sql
from tests.feed import write_tables

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if load_expected_sql(plan)]


@pytest.fixture(scope="module")
def data_dirs(data_root, hostile_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_root / "sf0.01"),
        "hostile": hostile_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a result lookup for the selected tests. Plans run concurrently because small queries leave most cores idle."""

    def run_plan(name: str, tables: str):
        return PLANS[name](spark.newSession(), data_dirs[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        (case["name"], case["tables"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    yield lambda name, tables: futures.pop((name, tables)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "hostile"])
def test_matches_sql(results, data_dirs, name, tables):
    assert_same_rows(
        results(name, tables),
        run_sql(load_expected_sql(PLANS[name]), data_dirs[tables]),
    )


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(results, name, tables):
    assert results(name, tables).num_rows == 0


def test_every_plan_has_docstring():
    assert [name for name, plan in PLANS.items() if not plan.__doc__] == []
