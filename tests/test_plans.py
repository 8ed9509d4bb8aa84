"""Compare each plan with its brute-force reference model and, where available, its equivalent SQL query."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from spoolway.plans.index import PLANS
from spoolway.plans.statements import load_sql_statements
from spoolway.schemas import TABLE_SCHEMAS
from tests.helpers import assert_same_rows
from tests.model import MODELS, Tables
from tests.model.laws import LAWS
from tests.odd_recording import write_recording

STATEMENTS = load_sql_statements()
CASES = ("recorded", "odd_and_finely_divided", "empty")


@pytest.fixture(scope="module")
def cases(spark, fine_spark, test_data_dir, tmp_path_factory):
    return {
        "recorded": (spark, f"{test_data_dir}/sf0.01"),
        "odd_and_finely_divided": (
            fine_spark,
            write_recording(tmp_path_factory.mktemp("odd")),
        ),
        "empty": (
            spark,
            write_recording(tmp_path_factory.mktemp("empty"), is_empty=True),
        ),
    }


@pytest.fixture(scope="module")
def results(request, cases):
    """Yield a result future for each selected plan and case. Plans are latency-bound, so they run concurrently."""

    def run_plan(name, case):
        session, data_dir = cases[case]
        return PLANS[name](session, data_dir).collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    plan_cases = dict.fromkeys(
        (params["name"], params["case"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {plan_case: pool.submit(run_plan, *plan_case) for plan_case in plan_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("case", CASES)
def test_plan_matches_reference_model(name, case, cases, results):
    rows = results[name, case].result()
    tables = Tables(cases[case][1])
    if name in LAWS:
        LAWS[name](tables, rows)
    else:
        assert_same_rows(rows, MODELS[name](tables))
    assert bool(rows) == (case != "empty")


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("case", CASES)
def test_plan_matches_sql(name, case, cases, results):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{cases[case][1]}/{table}.parquet").create_view(table)
        expected = conn.sql(STATEMENTS[name])
        rows = results[name, case].result()
        assert_same_rows(rows, expected.fetchall())
        assert not rows or rows[0].__fields__ == expected.columns
