"""Test read amplification and edge case handling in the large jobs. All sales are synthetic."""

import uuid
from collections.abc import Callable
from datetime import date, timedelta

import pytest

from tests.builders import change, csv_line, make_sale, write_tables
from tests.compare import assert_same_rows, run_sql_definition
from undersold.operators.skew import find_skew_boundaries
from undersold.plans.inputs import InputTables
from undersold.plans.run import DataFolder, run_discount_job
from undersold.session import MAX_BROADCAST_BYTES, SINGLE_TASK_ROWS
from undersold.updates.discount_table import DiscountTable
from undersold.updates.queries import (
    discount_summary_by_release,
    discounts_incremental_refresh,
)

MARKET_TABLES = {
    "hpi_monthly": [
        (date(year, month, 1), "england", *[year - 1900.0] * 6)
        for year in range(2000, 2022)
        for month in range(1, 13)
    ],
    "postcode_areas": [("LS", "Leeds", "England")],
}
# Two sales per property, few of them forced, plus one hot-key address that triggers slicing.
REGISTER = [
    make_sale(category, day, 90_000, paon=str(n))
    for n in range(10_000)
    for category, day in (("A", "2015-01-15"), ("A" if n % 100 else "B", "2018-01-15"))
] + [
    make_sale(
        "AAAAAAAAAB"[n % 10],
        str(date(2000, 1, 1) + timedelta(20 * n)),
        50_000,
        paon="RESORT",
    )
    for n in range(300)
]
CHANGES = [
    change(n, 1 + n % 3, "CCCD"[n % 4], sale | {"price": 85_000})
    for n, sale in enumerate(REGISTER[1::200])
]

BOUGHT = make_sale("A", "2010-01-15", 100_000)
RESOLD = make_sale("B", "2015-02-10", 75_000)
EDGE_CASE_SALES = [
    *[BOUGHT, RESOLD] * 2,
    make_sale("A", None, 60_000),
    make_sale(None, "2020-01-15", None),
    make_sale("A", "2010-01-15", 100_000, paon=None),
    make_sale("B", "2015-02-10", 75_000, paon=None),
    make_sale("A", "2010-01-15", 100_000, paon=""),
    make_sale("A", "2011-01-15", 100_000, paon="2"),
]
EDGE_CASE_CHANGES = [
    *[change(1, 1, "a", make_sale("b", "2016-03-01", 70_000, paon=""))] * 2,
    change(2, 2, "C", RESOLD | {"street": None}),
    change(3, 3, "C", RESOLD | {"paon": "2"}),
    change(4, 3, "D", make_sale(None, None, None)),
    change(5, 4, None, BOUGHT | {"price": 1}),
]
parametrize_edge_cases = pytest.mark.parametrize(
    ("sales", "changes"),
    [
        (EDGE_CASE_SALES, EDGE_CASE_CHANGES),
        (EDGE_CASE_SALES, []),
        ([], EDGE_CASE_CHANGES),
    ],
    ids=["odd rows", "no changes", "no sales"],
)


@pytest.fixture(scope="module")
def register(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("register")
    return write_tables(
        folder, price_paid=REGISTER, price_paid_updates=CHANGES, **MARKET_TABLES
    )


@pytest.fixture
def passes(spark, configure) -> Callable[[Callable], tuple]:
    """Provide a function that runs an action and returns (result, rows read / len(REGISTER))."""
    configure(SINGLE_TASK_ROWS, 200)
    configure("spark.sql.shuffle.partitions", 8)
    sc = spark.sparkContext

    def measure_scans(action: Callable) -> tuple:
        sc.addJobTag(tag := uuid.uuid4().hex)
        try:
            result = action()
        finally:
            sc.removeJobTag(tag)
        jvm_context = sc._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
        stage_ids = {
            sid
            for jid in job_ids
            for sid in sc.statusTracker().getJobInfo(jid).stageIds
        }
        tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
        attempts = map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids)
        return result, sum(attempt.inputRecords() for attempt in attempts) / len(
            REGISTER
        )

    return measure_scans


@pytest.mark.parametrize(("broadcast_bytes", "most"), [(2**26, 4), (2_048, 10)])
def test_incremental_refresh_extracts_affected_histories_once(
    spark, register, passes, configure, tmp_path, broadcast_bytes, most
):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    inputs = InputTables(spark, register)
    discounts = DiscountTable(spark, str(tmp_path), inputs.market)
    discounts.rebuild(inputs.sales)
    _, scans = passes(
        lambda: discounts.apply_changes(inputs.table("price_paid_updates"))
    )
    assert_same_rows(
        discounts.read(), run_sql_definition(register, "merged_resale_discounts")
    )
    assert 1 < scans < most


@parametrize_edge_cases
def test_incremental_refresh_matches_sql_on_edge_cases(spark, tmp_path, sales, changes):
    folder = write_tables(
        tmp_path, price_paid=sales, price_paid_updates=changes, **MARKET_TABLES
    )
    expected = run_sql_definition(folder, "discounts_incremental_refresh")
    assert expected.num_rows == (2 if sales and changes else 0)
    assert_same_rows(discounts_incremental_refresh(spark, folder), expected)


def test_release_summary_rereads_only_histories_with_forced_sales(
    spark, register, passes
):
    summary, scans = passes(
        lambda: discount_summary_by_release(spark, register).toArrow()
    )
    assert summary.num_rows == 3
    assert_same_rows(
        summary, run_sql_definition(register, "discount_summary_by_release")
    )
    assert 1 < scans < 5


@parametrize_edge_cases
def test_release_summary_matches_sql_on_edge_cases(spark, tmp_path, sales, changes):
    folder = write_tables(
        tmp_path, price_paid=sales, price_paid_updates=changes, **MARKET_TABLES
    )
    expected = run_sql_definition(folder, "discount_summary_by_release")
    assert expected.num_rows == (4 if sales and changes else 0)
    assert_same_rows(discount_summary_by_release(spark, folder), expected)


def test_release_summary_raises_on_malformed_date_in_history_without_forced_sale(
    spark, tmp_path
):
    # The last sale's date is intentionally malformed.
    sales = [BOUGHT, RESOLD, make_sale("A", "2010-13-45", 100_000, paon="9")]
    folder = write_tables(
        tmp_path,
        price_paid=sales,
        price_paid_updates=EDGE_CASE_CHANGES,
        **MARKET_TABLES,
    )
    with pytest.raises(Exception, match="Malformed sale date"):
        discount_summary_by_release(spark, folder).collect()


def test_skew_boundaries_use_one_scan_and_size_slices_by_partition_count(
    spark, passes, configure
):
    configure(SINGLE_TASK_ROWS, 10_000)
    df = spark.range(100 * len(REGISTER)).selectExpr(
        "if(id % 4 = 0, null, id) AS k", "id"
    )
    boundaries, scans = passes(lambda: find_skew_boundaries(df, ["k"], ["id"]))
    assert 100 <= scans < 110
    assert boundaries.slice_rows == pytest.approx(
        100 * len(REGISTER) / 8 / 16, rel=0.02
    )
    assert boundaries.longest == pytest.approx(8 * 16 / 4, abs=3)


def test_discount_job_scans_parsed_sales_for_slicing_and_linking(
    spark, register, passes, tmp_path
):
    summary, scans = passes(
        lambda: run_on_csv(spark, REGISTER, register, tmp_path).toArrow()
    )
    assert summary.num_rows == 1
    assert_same_rows(summary, run_sql_definition(register, "regional_discount_summary"))
    assert 1 < scans < 3.6


@pytest.mark.parametrize(
    "sales", [EDGE_CASE_SALES * 9, []], ids=["odd rows", "no sales"]
)
def test_discount_job_matches_sql_on_edge_cases(spark, tiny_slices, tmp_path, sales):
    folder = write_tables(tmp_path, price_paid=sales, **MARKET_TABLES)
    expected = run_sql_definition(folder, "regional_discount_summary")
    assert expected.num_rows == (1 if sales else 0)
    assert_same_rows(run_on_csv(spark, sales, folder, tmp_path), expected)


def run_on_csv(spark, sales, tables_dir, work_dir):
    (work_dir / "sales.csv").write_text("".join(f"{csv_line(row)}\n" for row in sales))
    inputs = InputTables(spark, tables_dir)
    data = DataFolder(spark, f"{work_dir}/data")
    data.index.replace(inputs.table("hpi_monthly"))
    data.lookup.replace(inputs.table("postcode_areas"))
    return run_discount_job(
        spark, f"{work_dir}/sales.csv", None, None, f"{work_dir}/data"
    ).summary
