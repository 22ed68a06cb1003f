"""Compare every query expressible in SQL with its SQL definition under several configurations.

Job scheduling dominates the runtime of small queries, so the selected cases are submitted
up front to a thread pool, each with its own Spark session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_tables
from tests.builders import SCHEMAS, write_tables
from tests.compare import DEFINITIONS, assert_same_rows, run_sql_definition
from undersold.catalog import all_queries
from undersold.session import MAX_BROADCAST_BYTES, SINGLE_TASK_ROWS

QUERIES = all_queries()

SLICED_CONF = {SINGLE_TASK_ROWS: 16}
NO_BROADCAST_CONF = SLICED_CONF | {
    MAX_BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
NON_ANSI_NON_UTC_CONF = {
    "spark.sql.ansi.enabled": False,
    "spark.sql.session.timeZone": "Pacific/Apia",
}

# Maps each setting to (dataset, session config, query names).
SETTINGS = {
    "plain": ("sample", {}, [name for name in QUERIES if name in DEFINITIONS]),
    "sliced": (
        "few copies",
        SLICED_CONF,
        [
            "resale_discounts",
            "repeat_sale_pairs",
            "quick_resale_chains",
            "forced_resale_incidence",
            "hpi_revisions",
        ],
    ),
    "sliced copies": (
        "many copies",
        SLICED_CONF,
        [
            "sale_history",
            "resale_discounts",
            "sales_sorted_export",
            "resale_exclusion_reasons",
            "discount_by_value_decile",
            "comparable_sales_discount",
            "quick_resale_chains",
            "discount_rule_sensitivity",
            "post_sale_recovery",
            "forced_resale_incidence",
            "discount_summary_by_release",
            "linked_address_summary",
            "resale_detail_export",
            "forced_sale_stress_test",
        ],
    ),
    "salted": (
        "many copies",
        NO_BROADCAST_CONF,
        ["resale_discounts", "comparable_sales_discount"],
    ),
    "lenient": (
        "few copies",
        NON_ANSI_NON_UTC_CONF,
        ["discount_quarterly_trend", "stream_release_activity", "hpi_index_upsert"],
    ),
    "empty": (
        "empty",
        {},
        [
            "sales_column_profile",
            "exclusion_funnel",
            "discount_segment_cube",
            "sales_sorted_export",
            "stream_sales_csv_load",
            "address_clusters",
            "resale_detail_export",
            "forced_sale_stress_test",
            "discounts_incremental_refresh",
            "discount_summary_by_release",
        ],
    ),
}
CASES = [(name, setting) for setting, (*_, names) in SETTINGS.items() for name in names]


@pytest.fixture(scope="module")
def folders(spark, tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    return {
        "sample": tables,
        "few copies": write_edge_case_tables(root / "few", copies=2),
        "many copies": write_edge_case_tables(root / "many"),
        "empty": write_tables(root / "empty", **dict.fromkeys(SCHEMAS, ())),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name, setting):
        dataset, conf, _ = SETTINGS[setting]
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, str(value))
        return QUERIES[name](session, folders[dataset]).toArrow()

    module_items = [item for item in request.session.items if item.path == request.path]
    tests = [item for item in module_items if "results" in item.fixturenames]
    cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(results, folders, case):
    name, setting = case
    expected = run_sql_definition(folders[SETTINGS[setting][0]], name)
    assert expected.num_rows > 0 or setting == "empty"
    assert_same_rows(results[case].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "json_records_wide",
        "similar_address_pairs",
        "hedonic_price_model",
        "district_market_segments",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []
