"""Tests for incremental updates: precedence, idempotency and equivalence to a full rebuild."""

from datetime import date

from tests.builders import AREAS_SCHEMA, INDEX_SCHEMA, change, create_df, make_sale
from tests.compare import assert_same_rows, run_sql_definition
from undersold.plans.enrich import Market
from undersold.plans.inputs import InputTables
from undersold.plans.price_index import index_records
from undersold.rules import Rules
from undersold.sources.schemas import SALE_UPDATES_SCHEMA, SALES_SCHEMA
from undersold.updates.discount_table import DiscountTable
from undersold.updates.index_table import IndexTable
from undersold.updates.register import SalesRegister
from undersold.updates.versions import (
    get_register_as_of,
    get_release_dates,
    sale_versions,
    summarize_by_release,
)


def sale_with_price(transaction_id, price):
    return make_sale("A", "2010-01-15", price, transaction_id=transaction_id)


BASE_SALES = [
    sale_with_price(name, 1)
    for name in ("kept", "kept", "corrected", "deleted", "revived")
]
EARLIER_CHANGES = [
    change(90, 1, "C", sale_with_price("corrected", 2)),
    change(91, 1, "C", sale_with_price("deleted", 2)),
    change(92, 1, "D", sale_with_price("revived", 2)),
    change(93, 1, None, sale_with_price("kept", 2)),
]
LATER_CHANGES = [
    change(1, 2, "C", sale_with_price("corrected", 3)),
    change(2, 2, "c", sale_with_price("corrected", None)),
    change(3, 2, "d", sale_with_price("deleted", 3)),
    change(4, 2, "A", sale_with_price("revived", 3)),
    change(5, 2, "C", sale_with_price("unknown", 3)),
    change(6, 2, "D", sale_with_price("never there", 3)),
    change(7, 2, " A", sale_with_price("kept", 3)),
]


def prices(sales):
    return sorted(sales.select("transaction_id", "price").collect())


def test_late_and_duplicate_changes_do_not_overwrite_newer_changes(spark, tmp_path):
    register = SalesRegister(spark, str(tmp_path))
    for batch in (LATER_CHANGES, EARLIER_CHANGES * 2, LATER_CHANGES):
        register.create(create_df(spark, BASE_SALES, SALES_SCHEMA))
        register.apply(create_df(spark, batch, SALE_UPDATES_SCHEMA))
        expected = [("corrected", None), ("kept", 1), ("revived", 3), ("unknown", 3)]
        assert prices(register.sales()) == expected
    assert sorted(row.change_id for row in register.ignored.read().collect()) == [7, 93]


def test_reads_register_as_of_release_date(spark):
    updates = create_df(spark, EARLIER_CHANGES + LATER_CHANGES, SALE_UPDATES_SCHEMA)
    versions = sale_versions(create_df(spark, BASE_SALES, SALES_SCHEMA), updates)
    expected_before = [("corrected", 1), ("deleted", 1), ("kept", 1), ("revived", 1)]
    assert prices(get_register_as_of(versions, date(2022, 1, 27))) == expected_before
    expected_after = [("corrected", 2), ("deleted", 2), ("kept", 1)]
    assert prices(get_register_as_of(versions, date(2022, 1, 28))) == expected_after


def test_sales_after_resale_count_towards_min_sales_per_release(spark):
    history = [
        make_sale("A", "2010-01-15", 100_000),
        make_sale("B", "2015-02-10", 75_000),
    ]
    third_sale = make_sale("A", "2021-06-01", 120_000)
    updates = create_df(
        spark,
        [change(1, 1, "A", third_sale), change(2, 2, "D", third_sale)],
        SALE_UPDATES_SCHEMA,
    )
    index = [
        (month, "england", *[100] * 6) for month in (date(2010, 1, 1), date(2015, 2, 1))
    ]
    lookup = [("LS", "Leeds", "England")]
    market = Market.checked(
        create_df(spark, index, INDEX_SCHEMA), create_df(spark, lookup, AREAS_SCHEMA)
    )

    versions = sale_versions(create_df(spark, history, SALES_SCHEMA), updates)
    summary = summarize_by_release(
        versions, get_release_dates(updates), market, Rules(min_sales=3)
    )
    assert [row[:4] for row in summary.collect()] == [
        (date(2022, 1, 28), "england", 1, 0.25)
    ]


def test_incremental_refresh_matches_rebuild_and_is_idempotent(spark, tables, tmp_path):
    inputs = InputTables(spark, tables)
    discounts = DiscountTable(spark, str(tmp_path), inputs.market)
    discounts.rebuild(inputs.sales)
    diffs = [
        discounts.apply_changes(inputs.table("price_paid_updates")) for _ in range(2)
    ]
    assert [diff.isEmpty() for diff in diffs] == [False, True]
    assert_same_rows(
        discounts.read(), run_sql_definition(tables, "merged_resale_discounts")
    )


def test_repeated_index_upsert_writes_no_rows(spark, small_tables, tmp_path):
    inputs = InputTables(spark, small_tables)
    index = IndexTable(spark, str(tmp_path))
    index.create(inputs.table("hpi_monthly"))
    records = index_records(inputs.table("hpi_payloads"))
    assert [index.upsert(records).isEmpty() for _ in range(2)] == [False, True]
    expected = run_sql_definition(small_tables, "hpi_index_upsert").drop_columns(
        "action"
    )
    assert_same_rows(index.levels(), expected)
