"""Test sketches, confidence intervals and robust means against exact in-memory results."""

import random

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import assert_same_rows, run_sql_definition
from undersold.models.means import bootstrap_interval, sigma_clipped_mean
from undersold.models.queries import clipped_mean_discount, discount_bootstrap_interval
from undersold.reports.market import estimate_homes_sold
from undersold.reports.queries import approx_distinct_properties, approx_price_quantiles


def clip(values):
    """Apply 3-sigma clipping; return the number of passes that removed outliers and the inliers."""
    for iterations in range(len(values)):
        inliers = values[abs(values - values.mean()) <= 3 * values.std()]
        if len(inliers) == len(values):
            return iterations, inliers
        values = inliers


def test_price_percentiles_are_within_rank_error_bound(spark, tables):
    sales = (
        run_sql_definition(tables, "located_sales")
        .to_pandas()
        .dropna(subset=["price", "transfer_date"])
    )
    sales = sales[sales.ppd_category.isin(["a", "b"])]
    groups = sales.groupby(
        ["region", sales.transfer_date.map(lambda d: d.year), "ppd_category"]
    )
    rows = approx_price_quantiles(spark, tables).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        prices = groups.get_group(row[:3]).price.to_numpy()
        assert row.sale_count == len(prices)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            ranks = np.flatnonzero(np.sort(prices) == estimate) + 1
            assert abs(ranks - quantile * len(prices)).min() <= 0.001 * len(prices) + 1


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, tables):
    assert_same_rows(
        approx_distinct_properties(spark, tables),
        run_sql_definition(tables, "homes_sold"),
    )


def test_approx_distinct_count_is_accurate_regardless_of_duplicates(spark):
    def estimate_counts(copies, partitions):
        sales_df = spark.range(200_000 * copies, numPartitions=partitions).selectExpr(
            "'wales' AS region",
            "string(id % 200000 % 150000) AS full_address",
            "make_date(2000 + id % 200000 div 100000, 1, 1) AS transfer_date",
        )
        return [
            value
            for row in sorted(estimate_homes_sold(sales_df).collect())
            for value in row[3:]
        ]

    baseline = estimate_counts(copies=1, partitions=1)
    assert baseline == pytest.approx([100_000, 100_000, 100_000, 150_000], rel=0.03)
    assert estimate_counts(copies=2, partitions=7) == baseline


def test_bootstrap_interval_matches_clustered_standard_error(spark, tables):
    resale_discounts = run_sql_definition(tables, "resale_discounts")
    region_groups = resale_discounts.to_pandas().query("discount > 0").groupby("region")
    rows = sorted(discount_bootstrap_interval(spark, tables).collect())
    assert (
        len(rows) == region_groups.ngroups
        and max(row.address_count for row in rows) >= 100
    )
    for row in rows:
        resales = region_groups.get_group(row.region)
        mean = resales.discount.mean()
        assert row[1:4] == pytest.approx(
            (len(resales), resales.full_address.nunique(), mean)
        )
        assert (
            resales.discount.min()
            <= row.ci_low
            <= row.ci_high
            <= resales.discount.max()
        )
        if row.address_count >= 100:
            address_residuals = (
                (resales.discount - mean).groupby(resales.full_address).sum()
            )
            standard_error = np.sqrt((address_residuals**2).sum()) / len(resales)
            bounds = (mean - 1.96 * standard_error, mean + 1.96 * standard_error)
            assert row[4:] == pytest.approx(bounds, abs=0.6 * standard_error)

    recomputed_df = bootstrap_interval(
        spark.createDataFrame(resale_discounts).repartition(5)
    )
    assert [row[4:] for row in sorted(recomputed_df.collect())] == [
        row[4:] for row in rows
    ]


def test_bootstrap_interval_has_zero_width_for_single_resale(spark):
    schema = "region string, full_address string, discount double"
    resales_df = create_df(spark, [("wales", "1", 0.3)], schema)
    assert bootstrap_interval(resales_df).collect() == [("wales", 1, 1, 0.3, 0.3, 0.3)]


def test_clipped_means_match_brute_force(spark, tables):
    resales = (
        run_sql_definition(tables, "resale_discounts")
        .to_pandas()
        .dropna(subset="discount")
    )
    groups = resales.groupby(["region", "property_type"]).discount
    rows = clipped_mean_discount(spark, tables).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group(row[:2]).to_numpy()
        iterations, inliers = clip(values)
        expected = (
            iterations,
            len(inliers),
            len(values) - len(inliers),
            inliers.mean(),
            inliers.std(),
        )
        assert row[2:] == pytest.approx(expected)


def test_sigma_clipping_handles_edge_cases(spark):
    rng = random.Random(3)
    values_with_outliers = [rng.random() for _ in range(50)] + [
        (-30.0) ** n for n in range(1, 9)
    ]
    groups = {
        "equal": [0.1] * 30,
        "on the limit": [0.1] * 9 + [0.7],
        None: values_with_outliers,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [None, *values]
    ]
    result_df = sigma_clipped_mean(
        create_df(spark, rows, "name string, discount double"), by=["name"]
    )
    iterations, inliers = clip(np.array(values_with_outliers))
    assert iterations == 8
    assert {row.name: row[1:] for row in result_df.collect()} == {
        "equal": pytest.approx((0, 30, 0, 0.1, 0)),
        "on the limit": pytest.approx((0, 10, 0, 0.16, 0.18)),
        None: pytest.approx((8, 50, 8, inliers.mean(), inliers.std())),
    }
