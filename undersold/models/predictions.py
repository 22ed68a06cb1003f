"""Predictive models trained on earlier sales and evaluated on later ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, log, lower, quarter, when, year

from undersold.functions.dates import whole_years
from undersold.functions.pricing import discount
from undersold.models.effects import Attribute, fit_and_predict, home_attributes
from undersold.plans.eligibility import (
    above_price_floor,
    has_indexed_type,
    held_longer_than,
    is_forced,
    is_ordinary,
    sold_since,
)
from undersold.plans.sales import deduplicate_sales
from undersold.rules import DEFAULT_RULES, Rules
from undersold.session import materialize


def predict_prices(
    sales: DataFrame, test_since: date = date(2021, 1, 1), rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict each sale's price from its location, attributes and quarter alone.

    Unlike the indexed previous price, this needs no earlier sale of the property. The model is
    trained on ordinary sales before ``test_since`` (``role`` train). Later ordinary sales (test)
    measure its accuracy, and possibly forced sales (forced) are scored to estimate their discount.
    """
    location_cols = ["district", "town", "postcode"]
    role = (
        when(is_forced(), "forced")
        .when(sold_since(test_since), "test")
        .otherwise("train")
    )
    eligible_sales = sales.filter(
        (is_ordinary() | is_forced())
        & col("transfer_date").isNotNull()
        & above_price_floor(rules.price_floor)
        & has_indexed_type(rules.excluded_type)
    ).withColumns(
        {
            "role": role,
            "town": lower("town_city"),
            "quarter": year("transfer_date") * 4 + quarter("transfer_date"),
        }
    )
    model_cols = ["role", "price", "quarter", "property_type", "tenure", "new_build"]
    predictions = fit_and_predict(
        materialize(deduplicate_sales(eligible_sales, *model_cols, *location_cols)),
        target=when(col("role") == "train", log("price")),
        attributes=[
            *home_attributes(),
            Attribute(col("quarter"), is_ordered=True, penalty=200),
        ],
        places=location_cols,
        place_prior=2,
    )
    expected_price = exp("prediction")
    return predictions.select(
        "transaction_id",
        "role",
        "price",
        expected_price.alias("expected_price"),
        discount(expected_price, col("price")).alias("discount"),
    )


def score_forced_resales(
    located_pairs: DataFrame,
    test_since: date = date(2020, 1, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the forced-sale probability of resales of ordinary purchases from ``test_since``.

    The model is trained on earlier resales. Its features are the property attributes, location,
    purchase year and holding period, but never the resale price.
    """
    resales = located_pairs.filter(
        is_ordinary("_lag")
        & (is_ordinary() | is_forced())
        & held_longer_than(rules.min_months)
        & sold_since(rules.forced_since)
        & has_indexed_type(rules.excluded_type)
    ).select(
        "transaction_id",
        "region",
        "district",
        "property_type",
        "tenure",
        "new_build_lag",
        year("transfer_date_lag").alias("year_bought"),
        whole_years(col("months_since_last_sale")).alias("years_held"),
        is_forced().alias("is_forced"),
        sold_since(test_since).alias("is_test"),
    )
    predictions = fit_and_predict(
        materialize(resales),
        target=when(~col("is_test"), col("is_forced").cast("double")),
        attributes=[
            *home_attributes(new_build="new_build_lag"),
            Attribute(col("year_bought"), is_ordered=True, penalty=10),
            Attribute(col("years_held"), is_ordered=True, penalty=200),
        ],
        places=["region", "district"],
        place_prior=10,
        logistic=True,
    )
    return predictions.filter("is_test").select(
        "transaction_id", "is_forced", col("prediction").alias("probability")
    )
