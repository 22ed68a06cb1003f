"""Compare the repeat-sales indices with reference regressions on unaggregated sale pairs."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import run_sql_definition, run_sql
from undersold.models import queries
from undersold.models.repeat_sales import district_index, regional_index


@pytest.fixture(scope="module")
def ordinary_pairs(tables):
    pairs = run_sql_definition(tables, "repeat_sale_pairs").to_pandas()
    return pairs.query(
        "ppd_category == ppd_category_lag == 'a' and months_since_last_sale > 12"
    )


def quarter_of(day):
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def build_design_matrix(pairs, to_period):
    """Return the periods, pairs and -1/+1 design matrix of the largest connected component."""
    edges = list(
        zip(
            map(to_period, pairs.transfer_date_lag), map(to_period, pairs.transfer_date)
        )
    )
    components = []
    for edge in map(set, edges):
        components = [c for c in components if not c & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    periods = sorted(min(components, key=lambda c: (-len(c), min(c))))
    design = np.array(
        [[(p == end) - (p == start) for p in periods] for start, end in edges]
    )
    nonzero_mask = design.any(axis=1)
    return periods, pairs[nonzero_mask], design[nonzero_mask]


def fit(design, returns, weights):
    sqrt_w = np.sqrt(weights)
    return np.append(
        0, np.linalg.lstsq(design[:, 1:] * sqrt_w[:, None], returns * sqrt_w)[0]
    )


@pytest.mark.parametrize("weighted", [False, True])
def test_regional_index_matches_least_squares_fit(
    spark, tables, ordinary_pairs, weighted
):
    query = (
        queries.weighted_repeat_sales_index if weighted else queries.repeat_sales_index
    )
    expected = []
    for region, pairs in ordinary_pairs.query("region != 'unknown'").groupby("region"):
        quarters, pairs, design = build_design_matrix(pairs, quarter_of)
        returns = pairs.log_return.to_numpy()
        months = pairs.months_since_last_sale.to_numpy()
        levels = fit(design, returns, np.ones(len(pairs)))
        if weighted:
            variance = np.polyval(
                np.polyfit(months, (returns - design @ levels) ** 2, 1), months
            )
            levels = fit(design, returns, 1 / np.maximum(variance, 0.001))
        expected += [
            (region, quarter, count, pytest.approx(100 * np.exp(level), rel=1e-9))
            for quarter, count, level in zip(quarters, abs(design).sum(axis=0), levels)
        ]
    assert sorted(query(spark, tables).collect()) == expected


def test_published_index_gap_matches_reference(spark, tables):
    published = defaultdict(list)
    for row in run_sql(tables, "FROM hpi_monthly WHERE hpi > 0").to_pylist():
        published[row["region"], quarter_of(row["index_month"])].append(row["hpi"])
    log_ratios = {
        row[:2]: np.log(row.index_level / np.mean(published[row[:2]]))
        for row in queries.weighted_repeat_sales_index(spark, tables).collect()
        if row[:2] in published
    }
    expected = {
        key: np.expm1(
            log_ratio - np.mean([r for k, r in log_ratios.items() if k[0] == key[0]])
        )
        for key, log_ratio in log_ratios.items()
    }
    gaps = {
        row[:2]: row.gap for row in queries.published_index_gap(spark, tables).collect()
    }
    assert gaps == pytest.approx(expected)
    assert np.median(np.abs(list(gaps.values()))) < 0.05


def test_district_index_approximately_minimizes_robust_loss(
    spark, tables, ordinary_pairs
):
    index = (
        queries.robust_district_index(spark, tables).toPandas().sort_values("sale_year")
    )
    assert set(index.district) == set(ordinary_pairs.district)
    for district, pairs in ordinary_pairs.groupby("district"):
        years, pairs, design = build_design_matrix(pairs, lambda day: day.year)
        actual = index[index.district == district]
        assert list(actual.sale_year) == years and actual.index_level.iloc[0] == 100
        assert list(actual.pair_count) == list(abs(design).sum(axis=0))

        returns = pairs.log_return.to_numpy()
        losses = np.ones(len(pairs))
        for _ in range(30):
            losses = np.hypot(0.1, returns - design @ fit(design, returns, 1 / losses))
        actual_loss = np.hypot(0.1, returns - design @ np.log(actual.index_level)).sum()
        assert actual_loss == pytest.approx(losses.sum(), rel=3.2e-4)


def test_component_size_ties_are_broken_by_earliest_period(spark):
    spans = [(2005, 2008, 0.9), (2000, 2002, np.log(2))]
    pairs = create_df(
        spark,
        [
            ("x", "x", "a", "a", 24, date(a, 5, 1), date(b, 5, 1), growth)
            for a, b, growth in spans
        ],
        "region string, district string, ppd_category string, ppd_category_lag string, "
        "months_since_last_sale int, transfer_date_lag date, transfer_date date, log_return double",
    )
    assert sorted(regional_index(pairs, weighted=True).collect()) == [
        ("x", date(2000, 4, 1), 1, 100),
        ("x", date(2002, 4, 1), 1, pytest.approx(200)),
    ]
    assert [row.sale_year for row in sorted(district_index(pairs).collect())] == [
        2000,
        2002,
    ]
