"""Edge-case tests for column expressions."""

import calendar
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, sin

from tests.builders import create_df
from undersold.functions import dates, pricing, text
from undersold.functions.numbers import deterministic_sum
from undersold.rules import Rules

CASES = {
    text.strip_braces: {
        "{{x}}": "{x}",
        "É}": "É",
        "{": "",
        "{}": "",
        "x}\n": "x}\n",
        None: None,
    },
    text.decode_property_type: {
        "D": "detached",
        "f": "flat/maisonette",
        "X": None,
        " d": None,
    },
    text.parse_yes_flag: {"Y": True, "y": True, "yes": False, "": False, None: None},
    text.postcode_prefix: {"m1 1aa": "m1", " ls": " l", "m": "m", "": "", None: None},
    text.postcode_letters: {"m1 1aa": "m", "ls1": "ls", " ls": "", None: None},
    text.uri_last_segment: {
        "http://x/region/Wales": "Wales",
        "wales": "wales",
        "x/": "",
    },
    text.region_or_unknown: {"wales": "wales", "": "", None: "unknown"},
    text.try_parse_decimal: {
        "1.5": 1.5,
        "-.5": -0.5,
        "1e2": 100.0,
        "NaN": None,
        "1d": None,
    },
    text.try_parse_price: {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        " 1": None,
        "1\n": None,
        "١": None,
    },
    dates.try_parse_sale_date: {
        "2016-02-29 13:05": date(2016, 2, 29),
        "2016-02-29": date(2016, 2, 29),
        "2016-02-29 or so": date(2016, 2, 29),
        "2015-02-29": None,
        "2016-2-09": None,
        "2016-02-09T00:00": None,
        " 2016-02-09": None,
        "0000-01-01": None,
    },
    dates.parse_index_month: {
        "2015-02": date(2015, 2, 1),
        "2015-13": None,
        "2015-02-01": None,
    },
}


def evaluate(spark, function, values):
    df = create_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("function", "value"),
    [(dates.parse_sale_date, "2014-02-30 00:00"), (text.parse_price, "POA")],
)
def test_malformed_values_raise_regardless_of_ansi_mode(
    spark, configure, ansi, function, value
):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(spark, function, [None]) == {None: None}
    with pytest.raises(Exception, match=f"Malformed sale .*{value}"):
        evaluate(spark, function, [value])


def test_address_key_keeps_empty_parts_and_propagates_nulls(spark):
    keys = evaluate(
        spark, lambda c: text.address_key([lit("1"), c, lit("RUE É")]), ["", None]
    )
    assert keys == {"": "1, , rue é", None: None}


def test_whole_months_between_clamps_to_month_end(spark):
    def add_months(start: date, months: int) -> date:
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        return date(
            year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
        )

    days = [date(2015, 1, 1) + timedelta(n) for n in range(500)]
    days = [day for day in days if day.day == 1 or day.day > 26]
    date_ranges_df = create_df(
        spark, [(a, b) for a in days for b in days if a <= b], "a date, b date"
    )
    rows = date_ranges_df.select(
        "*", dates.whole_months_between(col("a"), col("b"))
    ).collect()
    for start, end, months in rows:
        assert add_months(start, months) <= end < add_months(start, months + 1)


def test_utc_date_ignores_the_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    late_evening = lit(datetime(2022, 1, 1, 23, 30, tzinfo=UTC))
    assert spark.range(1).select(dates.utc_date(late_evening)).first()[0] == date(
        2022, 1, 1
    )


def test_selects_index_series_by_new_build_flag_and_property_type(spark):
    expected = [
        (True, "terraced", "hpi_newbuild"),
        (None, "terraced", "hpi_terraced"),
        (False, None, "hpi"),
        (False, "other", "hpi"),
    ]
    properties_df = create_df(
        spark, expected, "new_build boolean, property_type string"
    )
    series = pricing.pick_index_series(
        properties_df.new_build, properties_df.property_type, lit
    )
    assert properties_df.select("*", series).collect() == expected


def test_discount_arithmetic(spark):
    expected_price = lit(200.0)
    price = lit(152)
    zero = lit(0.0)
    result_df = spark.range(1).select(
        pricing.discount(expected_price, price),
        pricing.conservative_discount(expected_price, price),
        pricing.conservative_discount(
            expected_price, price, Rules(haircut_on="expected")
        ),
        pricing.discount(zero, price),
        pricing.index_ratio(expected_price, zero),
        pricing.positive_index_ratio(zero, expected_price),
    )
    assert list(result_df.first()) == pytest.approx([0.24, 0.29, 0.2, None, None, None])


def test_deterministic_sum_does_not_depend_on_partitioning(spark):
    totals = {
        spark.range(10_000, numPartitions=n)
        .agg(deterministic_sum(sin("id")))
        .first()[0]
        for n in (1, 3, 7)
    }
    assert len(totals) == 1


@pytest.mark.parametrize(
    "wrong", [{"area_match": "x"}, {"haircut_on": "x"}, {"haircut": 1.0}]
)
def test_rules_reject_invalid_options(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Rules(**wrong)
