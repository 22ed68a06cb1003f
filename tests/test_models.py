"""Test fitted models against in-memory reference fits, held-out data and synthetic edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when, year

from tests.builders import create_df, make_sale
from tests.compare import assert_same_rows, run_sql_definition
from undersold.functions.numbers import ConvergenceError, deterministic_sum
from undersold.models import effects, mixture, queries
from undersold.models.predictions import predict_prices, score_forced_resales
from undersold.models.regression import fit_least_squares
from undersold.models.segments import FEATURES, segment_districts
from undersold.plans.inputs import InputTables
from undersold.plans.sales import clean_sales
from undersold.sources.schemas import SALES_SCHEMA


@pytest.fixture(scope="module")
def resales(tables):
    return run_sql_definition(tables, "resale_discounts").to_pandas()


def weighted_densities(values, weights, means, stddevs):
    return weights / stddevs * np.exp(-(((values[:, None] - means) / stddevs) ** 2) / 2)


def test_regression_matches_numpy(spark, tables, resales):
    rows = resales.query("discount > 0")
    terms = {
        "intercept": np.ones(len(rows)),
        "years_held": rows.months_since_last_sale / 12,
        "hpi_ratio": rows.hpi_ratio,
        **{
            t: rows.property_type == t
            for t in ("semi-detached", "terraced", "flat/maisonette")
        },
        "leasehold": rows.tenure == "l",
    }
    design_matrix = np.column_stack([*terms.values()])
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, rows.discount
    )
    r_squared = 1 - residual_sum_squares / (rows.discount.var(ddof=0) * len(rows))
    actual = queries.discount_drivers_regression(spark, tables).collect()
    assert {row.term: row[1:] for row in actual} == {
        term: pytest.approx((coefficient, len(rows), r_squared), rel=1e-8)
        for term, coefficient in zip(terms, coefficients)
    }


@pytest.mark.parametrize("size", [0, 1, 2, 9])
def test_collinear_and_constant_terms_yield_minimum_norm_solution(spark, size):
    rows = [(n * 0.7, 3 - n * 1.4, 0.1, 0.0, float(n * n + 1)) for n in range(size)]
    df = create_df(spark, rows, "a double, b double, c double, d double, y double")
    actual = fit_least_squares(df, df.y, {name: df[name] for name in "abcd"}).collect()
    if not size:
        assert actual == []
        return
    expected = np.linalg.pinv([(1, *row[:4]) for row in rows], 1e-10) @ [
        row[4] for row in rows
    ]
    assert [row.coefficient for row in actual] == pytest.approx(expected)
    assert (actual[0].r_squared is None) == (size == 1)


def test_price_model_beats_median_baseline_without_target_leakage(spark, tables):
    predictions = (
        queries.hedonic_price_model(spark, tables)
        .toPandas()
        .set_index("transaction_id")
    )
    test_set = predictions.query("role == 'test'")
    log_mae = abs(np.log(test_set.price / test_set.expected_price)).mean()
    assert (
        len(test_set) >= 500
        and log_mae < 0.6 * abs(np.log(test_set.price / test_set.price.median())).mean()
    )

    is_held_out = expr(
        "price > 10000 AND (ppd_category = 'b' OR year(transfer_date) >= 2021)"
    )
    perturbed_price = when(is_held_out, col("price") * 3).otherwise(col("price"))
    perturbed_df = predict_prices(
        InputTables(spark, tables)
        .sales.withColumn("price", perturbed_price)
        .repartition(3)
    )
    expected_prices = dict(
        perturbed_df.select("transaction_id", "expected_price").collect()
    )
    assert expected_prices == predictions.expected_price.to_dict()


def test_price_model_handles_unseen_and_null_values(spark):
    null_features = dict.fromkeys(
        ["postcode", "district", "town_city", "tenure", "new_build"]
    )
    rows = [
        make_sale("A", "2010-01-15", 100_000),
        make_sale("A", "9999-01-15", 500_000, property_type="F", **null_features),
        make_sale("B", "1900-01-15", 20_000, district="ELSEWHERE"),
    ]
    predictions = predict_prices(
        clean_sales(create_df(spark, rows, SALES_SCHEMA))
    ).collect()
    assert {row.role: row.expected_price for row in predictions} == pytest.approx(
        dict.fromkeys(["train", "test", "forced"], 100_000)
    )


def test_classifier_ranks_held_out_resales_without_target_leakage(spark, tables):
    scored = queries.forced_resale_classifier(spark, tables).toPandas()
    positive_scores, negative_scores = (
        scored.probability[scored.is_forced == label] for label in (True, False)
    )
    assert len(scored) >= 500 and scored.probability.between(0, 1).all()
    assert (
        positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()
    ).mean() > 0.62
    assert abs(scored.probability.mean() - scored.is_forced.mean()) < 0.05

    pairs_df = InputTables(spark, tables).located_pairs(
        "district", "property_type", "tenure", "new_build"
    )
    perturbed_category = when(year("transfer_date") >= 2020, "b").otherwise(
        col("ppd_category")
    )
    perturbed_df = pairs_df.where(col("ppd_category").isin("a", "b")).withColumns(
        {"ppd_category": perturbed_category, "price": lit(20_000)}
    )
    probabilities = dict(score_forced_resales(perturbed_df).drop("is_forced").collect())
    assert probabilities == dict(zip(scored.transaction_id, scored.probability))


def test_mixture_log_likelihood_matches_reference_em_fit(spark, tables, resales):
    training_set = resales[resales.discount.between(-0.5, 0.9)]
    values = training_set.discount.to_numpy()
    weights, means, stddevs = np.array([[0.5, 0.5], [0, 0.25], [0.1, 0.1]])
    for _ in range(3_000):
        responsibilities = weighted_densities(values, weights, means, stddevs)
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        means = values @ responsibilities / responsibilities.sum(axis=0)
        variances = (responsibilities * (values[:, None] - means) ** 2).sum(
            axis=0
        ) / responsibilities.sum(axis=0)
        stddevs = np.maximum(np.sqrt(variances), 0.01)

    market, forced = queries.discount_mixture(spark, tables).collect()
    assert (market.component, forced.component) == ("market", "forced")
    assert market.mean_discount < forced.mean_discount and market.resale_count == len(
        values
    )
    assert market.weight + forced.weight == pytest.approx(1)
    densities = weighted_densities(values, *np.array([market[1:4], forced[1:4]]).T)
    reference_log_likelihood = np.log(
        weighted_densities(values, weights, means, stddevs).sum(axis=1)
    ).mean()
    assert np.log(densities.sum(axis=1)).mean() > reference_log_likelihood - 1e-4

    scored_df = queries.resale_forced_probabilities(spark, tables)
    assert dict(
        scored_df.select("transaction_id", "forced_probability").collect()
    ) == pytest.approx(
        dict(zip(training_set.transaction_id, densities[:, 1] / densities.sum(axis=1)))
    )


def test_mixture_handles_insufficient_or_constant_data(spark):
    def fit(values):
        return mixture.fit_mixture(
            create_df(spark, [(v,) for v in values], "discount double")
        )

    small_sample_fit = fit([0.1] * 19 + [None, 0.95])
    assert (
        small_sample_fit is None
        and mixture.describe_mixture(spark, small_sample_fit).isEmpty()
    )
    for component in fit([0.9] * 20)[:2]:
        assert component.weight > 0 and component[1:] == pytest.approx((0.9, 0.01))


def test_fit_raises_when_it_does_not_converge(spark, small_tables, monkeypatch):
    monkeypatch.setattr(mixture, "_MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError, match="mixture"):
        mixture.fit_mixture(spark.range(50).select((col("id") / 100).alias("discount")))
    monkeypatch.setattr(effects, "_NEWTON_STEPS", 1)
    with pytest.raises(ConvergenceError, match="effects"):
        queries.hedonic_price_model(spark, small_tables)


def test_deterministic_sum_preserves_precision_with_large_values(spark):
    values_df = create_df(
        spark, [(2.0**60,), (0.25,), (-(2.0**60),)], "value double"
    ).coalesce(1)
    assert values_df.agg(deterministic_sum(col("value"))).first()[0] == 0.25


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, tables):
    segmented = queries.district_market_segments(spark, tables).toArrow()
    assert_same_rows(
        segmented.drop_columns("segment"),
        run_sql_definition(tables, "district_profiles"),
    )
    points = segmented.select(FEATURES).to_pandas().to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def get_assigned_centroids(labels):
        return np.array([points[labels == label].mean(axis=0) for label in labels])

    def compute_kmeans_inertia(centroids):
        for _ in range(15):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = get_assigned_centroids(labels)
        return ((points - centroids) ** 2).sum()

    rng = np.random.default_rng(5)
    best_inertia = min(
        compute_kmeans_inertia(rng.choice(points, 4, replace=False)) for _ in range(100)
    )
    labels = segmented["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    assert ((points - get_assigned_centroids(labels)) ** 2).sum() <= 1.15 * best_inertia

    repartitioned_df = spark.createDataFrame(
        segmented.drop_columns("segment")
    ).repartition(3)
    assert_same_rows(segment_districts(repartitioned_df), segmented)


@pytest.mark.parametrize(
    "prices", [[12], [12, 12], [11, 12, 12], [11] * 30 + [11.001, 12, 13]]
)
def test_up_to_four_distinct_profiles_get_separate_segments(spark, prices):
    rows = [(str(n), 0.1, 0.0, price) for n, price in enumerate(prices)]
    profiles_df = create_df(
        spark, rows, "district string, " + " double, ".join(FEATURES) + " double"
    )
    actual = {
        (row.mean_log_price, row.segment)
        for row in segment_districts(profiles_df).collect()
    }
    assert actual == {
        (price, segment) for segment, price in enumerate(sorted(set(prices)))
    }
