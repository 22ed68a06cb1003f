"""Test detection of synthetic repossessions and the false positive rate on ordinary sales."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tests.builders import AREAS_SCHEMA, INDEX_SCHEMA, create_df, make_sale
from tests.compare import run_sql_definition
from tests.test_discounts import AREA_ROWS, INDEX_ROWS
from undersold.models import queries
from undersold.models.repossessions import (
    gather_evidence,
    identify_repossessions,
    summarize_repossessions,
)
from undersold.plans.enrich import Market
from undersold.plans.inputs import InputTables
from undersold.plans.sales import clean_sales
from undersold.sources.schemas import SALES_SCHEMA

EVIDENCE_SCHEMA = (
    "transaction_id string, region string, is_candidate boolean, basis string, discount double, "
    "months_held int, months_to_next int, is_deal boolean"
)


def test_evidence_and_reasons_match_worked_example(spark):
    rows = [
        make_sale("A", "2010-01-15", 100_000),
        *[make_sale("B", "2015-02-10", 120_000, transaction_id="resale")] * 2,
        make_sale("A", "2015-08-10", 100_000),
        make_sale("A", "2015-03-01", 200_000, paon="2"),
        make_sale("A", "2015-03-01", 400_000, paon="3"),
        make_sale("B", "2015-02-11", 150_000, paon="4", transaction_id="first sale"),
        make_sale("B", "2015-02-12", 11_000, paon="5", transaction_id="slip"),
        make_sale("B", None, None, paon=None, transaction_id="blank"),
        *(
            make_sale("B", "2015-04-01", 180_000, paon=key, transaction_id=key)
            for key in ("x", "y")
        ),
    ]
    market = Market.checked(
        create_df(spark, INDEX_ROWS, INDEX_SCHEMA),
        create_df(spark, AREA_ROWS, AREAS_SCHEMA),
    )
    evidence = gather_evidence(
        clean_sales(create_df(spark, rows, SALES_SCHEMA)), market
    )
    predictions = identify_repossessions(evidence).withColumn(
        "discount", F.round("discount", 6)
    )
    assert sorted(predictions.drop("region").collect()) == [
        ("blank", None, None, None, None, None, "undecided", "no_valuation"),
        (
            "first sale",
            "comparables",
            0.25,
            None,
            None,
            None,
            "undecided",
            "too_few_sales",
        ),
        ("resale", "previous_sale", 0.2, 60, 6, None, "undecided", "too_few_sales"),
        (
            "slip",
            "comparables",
            0.945,
            None,
            None,
            None,
            "undecided",
            "implausible_price",
        ),
        ("x", "comparables", 0.1, None, None, 0, "portfolio_deal", None),
        ("y", "comparables", 0.1, None, None, 0, "portfolio_deal", None),
    ]


def test_detects_synthetic_repossessions_with_skewed_discount_distribution(spark):
    rng = np.random.default_rng(4)

    def make_evidence_rows(label, discounts, quick_resale_rate):
        return [
            (f"{label} {n}", "wales", label != "control", "previous_sale", discount, 40)
            + (3 if rng.random() < quick_resale_rate else None, False)
            for n, discount in enumerate(discounts.tolist())
        ]

    rows = make_evidence_rows("control", 1 - np.exp(rng.laplace(0, 0.04, 6000)), 0.1)
    rows += make_evidence_rows(
        "market_price", 1 - np.exp(rng.laplace(0, 0.04, 3000)), 0.1
    )
    rows += make_evidence_rows("repossession", rng.uniform(0.12, 0.48, 1500), 0.6)
    predictions = identify_repossessions(create_df(spark, rows, EVIDENCE_SCHEMA))
    actual = predictions.toPandas()
    assert (actual.transaction_id.str.split().str[0] == actual.verdict).mean() > 0.97

    borderline = actual[actual.discount.between(0.12, 0.14)]
    mean_probs = borderline.groupby(
        borderline.months_to_next.notna()
    ).forced_probability.mean()
    assert mean_probs[True] > mean_probs[False] + 0.1
    summary = summarize_repossessions(predictions).first()
    assert summary.repossession_discount == pytest.approx(0.3, abs=0.02)
    assert summary.repossession_share == pytest.approx(1 / 3, abs=0.03)


def test_false_positive_rate_is_low_on_ordinary_sales(spark, tables):
    inputs = InputTables(spark, tables)
    ordinary = gather_evidence(inputs.sales, inputs.market).where("NOT is_candidate")
    relabelled = ordinary.withColumn(
        "is_candidate", xxhash64("transaction_id") % 2 == 0
    )
    predictions = (
        identify_repossessions(relabelled).toPandas().query("verdict != 'undecided'")
    )
    assert (
        len(predictions) > 1000
        and (predictions.verdict == "repossession").mean() < 0.05
    )


def test_every_candidate_is_classified_and_counted_in_summary(spark, tables):
    predictions = queries.repossession_identification(spark, tables).toPandas()
    sales = (
        run_sql_definition(tables, "sales_clean")
        .to_pandas()
        .query("ppd_category == 'b'")
    )
    assert sorted(predictions.transaction_id) == sorted(set(sales.transaction_id))
    assert (predictions.reason.notna() == (predictions.verdict == "undecided")).all()

    published = (
        run_sql_definition(tables, "regional_discount_summary")
        .to_pandas()
        .set_index("region")
    )
    summary_df = queries.repossession_discount_summary(spark, tables)
    summary = {row.region: row for row in summary_df.collect()}
    assert sum(row.sale_count for row in summary.values()) == len(predictions)
    for region, discount in published.discount.items():
        resales = predictions.query(
            "region == @region and basis == 'previous_sale' and reason.isna()"
        )
        weighted_avg = np.average(resales.discount, weights=resales.forced_probability)
        assert summary[region][-2:] == pytest.approx((weighted_avg, discount))
        assert resales.repossession_discount.tolist() == pytest.approx(
            [weighted_avg] * len(resales)
        )
