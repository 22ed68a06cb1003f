"""Test that incremental updates scale with the size of the change and match a full rebuild."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    AREAS_SCHEMA,
    INDEX_SCHEMA,
    change,
    create_df,
    make_sale,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql_definition
from undersold.operators import temporal
from undersold.operators.windows import SplitWindow
from undersold.plans.enrich import Market
from undersold.plans.sales import clean_sales
from undersold.sources.schemas import SALE_UPDATES_SCHEMA, SALES_SCHEMA
from undersold.updates import discount_table
from undersold.updates.discount_table import DiscountTable
from undersold.updates.queries import discount_summary_by_release
from undersold.updates.register import SalesRegister
from undersold.updates.sales_table import history_ends

AREA_ROWS = [("LS", "Leeds", "England")]
INDEX_ROWS = [
    (date(year, month, 1), "england", *[year - 1900 + month / 12] * 6)
    for year in range(1996, 2024)
    for month in range(1, 12)
]
# A hot key: one address with a sale every five days, 10% of them in category B.
RESORT = [
    make_sale(
        "AAABAAAAAA"[n % 10],
        str(date(1996, 1, 1) + timedelta(5 * n)),
        20_000 + n,
        paon="RESORT",
    )
    for n in range(1_890)
]
LATE_RESALE = make_sale("B", "2023-06-01", 15_000, paon="RESORT")


@pytest.fixture
def market(spark):
    return Market.checked(
        create_df(spark, INDEX_ROWS, INDEX_SCHEMA),
        create_df(spark, AREA_ROWS, AREAS_SCHEMA),
    )


def write_input_tables(input_dir, sales, updates=()):
    reference_tables = {"hpi_monthly": INDEX_ROWS, "postcode_areas": AREA_ROWS}
    return write_tables(
        input_dir, price_paid=sales, price_paid_updates=updates, **reference_tables
    )


def random_sale(rng, **overrides):
    transfer_date = str(date(2008, 1, 1) + timedelta(50 * rng.randrange(110)))
    sale_args = (
        rng.choice("AAB"),
        rng.choice([transfer_date] * 30 + [None]),
        rng.choice([9_000, 50_000, 70_000]),
    )
    return make_sale(
        *sale_args, paon=rng.choice([*map(str, range(60)), None]), **overrides
    )


def random_changes(rng, base_sales, month):
    transaction_ids = [row["transaction_id"] for row in rng.sample(base_sales, 40)] + [
        f"new {n}" for n in range(20)
    ]
    return [
        change(
            100 * month + n,
            month,
            rng.choice("ACD"),
            random_sale(rng, transaction_id=transaction_id),
        )
        for n, transaction_id in enumerate(transaction_ids)
    ]


def test_new_sales_recompute_only_recent_history_of_hot_key(
    spark, market, tmp_path, monkeypatch, capsys
):
    other_sales = [random_sale(random.Random(n)) for n in range(200)]
    discounts = DiscountTable(spark, str(tmp_path / "job"), market)
    discounts.add_sales(
        clean_sales(create_df(spark, RESORT + other_sales, SALES_SCHEMA)), 0
    )

    def spy_history_ends(*args):
        history_ends_df = history_ends(*args)
        assert history_ends_df.count() < 10
        history_ends_df.explain("formatted")
        return history_ends_df

    monkeypatch.setattr(discount_table, "history_ends", spy_history_ends)
    batch = [make_sale("A", "2021-11-01", 30_000, paon="RESORT"), LATE_RESALE]
    discounts.add_sales(clean_sales(create_df(spark, batch, SALES_SCHEMA)), 1)

    plan = capsys.readouterr().out
    partition_filters = re.findall(r"/job/sales/.*\nPartitionFilters: (.*)", plan)
    assert len(partition_filters) == plan.count("/job/sales/") > 0
    assert all(
        re.search(r"bucket#\d+ = .*period#\d+ >= 10", predicate)
        for predicate in partition_filters
    )
    expected = run_sql_definition(
        write_input_tables(tmp_path / "all", RESORT + other_sales + batch),
        "resale_discounts",
    )
    assert LATE_RESALE["transaction_id"][1:-1] in expected["transaction_id"].to_pylist()
    assert_same_rows(discounts.read(), expected)


def test_successive_upserts_and_deletes_match_full_rebuild(spark, market, tmp_path):
    rng = random.Random(3)
    base_sales = [random_sale(rng) for _ in range(400)]
    updates = []
    discounts = DiscountTable(spark, str(tmp_path), market, buckets=3)
    discounts.rebuild(clean_sales(create_df(spark, base_sales, SALES_SCHEMA)))
    for month in (1, 2):
        updates += (changes := random_changes(rng, base_sales, month))
        discounts = DiscountTable(spark, str(tmp_path), market)
        discounts.apply_changes(create_df(spark, changes, SALE_UPDATES_SCHEMA))
    expected = run_sql_definition(
        write_input_tables(tmp_path / "all", base_sales, updates),
        "merged_resale_discounts",
    )
    assert_same_rows(discounts.read(), expected)


def test_register_update_reads_only_affected_bucket(spark, tmp_path, monkeypatch):
    register = SalesRegister(spark, str(tmp_path))
    register.create(create_df(spark, RESORT, SALES_SCHEMA))
    original_read = register.table.read
    row_counts = []

    def spy_read(partitions):
        row_counts.append(original_read(partitions).count())
        return original_read(partitions)

    monkeypatch.setattr(register.table, "read", spy_read)
    register.apply(
        create_df(spark, [change(1, 1, "D", RESORT[0])], SALE_UPDATES_SCHEMA)
    )
    assert 0 < sum(row_counts) < len(RESORT) / 4


def test_summary_does_not_duplicate_hot_key_rows_per_release(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    base_sales = [random_sale(rng) for _ in range(300)]
    updates = [
        update
        for month in range(1, 13)
        for update in random_changes(rng, base_sales, month)
    ]
    updates += [
        change(n, 1 + n % 12, "D", sale)
        for n, sale in enumerate(rng.sample(RESORT, 99))
    ]
    updates.append(change(99, 6, "A", LATE_RESALE))
    input_dir = write_input_tables(tmp_path, RESORT + base_sales, updates)
    hot_key_counts = []

    def spy_split_window(df, *args):
        hot_key_counts.append(
            df.filter(col("full_address").startswith("resort")).count()
        )
        return SplitWindow(df, *args)

    monkeypatch.setattr(temporal, "SplitWindow", spy_split_window)
    summary_df = discount_summary_by_release(spark, input_dir)
    assert_same_rows(
        summary_df, run_sql_definition(input_dir, "discount_summary_by_release")
    )
    assert len(RESORT) < sum(hot_key_counts) < 2 * len(RESORT)
