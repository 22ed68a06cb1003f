"""Tests for audits and reports against hand-calculated values on a small synthetic register."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import log, sqrt
from statistics import mean

import pytest

from tests.builders import (
    document,
    create_df,
    make_html_table,
    make_index_record,
    make_sale,
    write_tables,
)
from undersold.catalog import all_queries
from undersold.reports.risk import find_drawdowns

BOUGHT = ("A", "2010-01-15", 100_000)
BOUGHT_LATER = ("A", "2014-01-15", 100_000)
WELSH_FIELDS = {"postcode": "CF1 1AA", "district": "WEST", "town_city": "CARDON"}

# Transaction IDs are the case name plus the sale number. Inline comments give resale discounts.
HOME_CASES = {
    "plain": (
        [BOUGHT, ("B", "2015-02-10", 120_000), ("A", "2016-02-10", 162_000)],
        {},
    ),  # 0.2
    "gain": ([("A", "2010-01-15", 64_000), ("B", "2015-02-10", 120_000)], {}),  # -0.25
    "flat": (
        [BOUGHT_LATER, ("B", "2015-08-20", 64_000)],  # 0.5
        {"property_type": "F", "tenure": "L", "district": "SOUTH BANK"},
    ),
    "welsh": ([BOUGHT, ("B", "2015-02-10", 84_000)], WELSH_FIELDS),  # 0.3
    "mixed": (
        [
            BOUGHT,
            ("B", "2013-09-30", 90_000),
            ("A", "2014-01-15", 8_000),
            ("B", "2015-02-20", 10_800),  # 0.1
        ],
        {},
    ),
    "brief": ([BOUGHT_LATER, ("B", "2015-02-14", 90_000)], {}),
    "floor": ([BOUGHT, ("B", "2015-02-11", 10_000)], {}),
    "other": ([BOUGHT, ("B", "2015-02-12", 90_000)], {"property_type": "O"}),
    "letter": ([BOUGHT, ("B", "2015-02-10", 90_000)], {"postcode": "M1 1AA"}),
    "month": ([BOUGHT, ("B", "2013-10-01", 90_000)], {}),
    "level": (
        [BOUGHT, ("B", "2015-02-10", 90_000)],
        WELSH_FIELDS | {"property_type": "F"},
    ),
    "blank": ([("B", "2015-02-13", 90_000)], {"saon": None}),
    "single": ([("B", "2016-02-10", 90_000)], {}),
    "control": ([BOUGHT_LATER, ("A", "2015-02-16", 114_000)], {}),
    "padded": ([("A", "2015-08-01", 126_000)], {"county": " SHIRE"}),
}
SALE_ROWS = [
    make_sale(*sale_args, transaction_id=f"{name}{number}", paon=name, **overrides)
    for name, (history, overrides) in HOME_CASES.items()
    for number, sale_args in enumerate(history, 1)
]
ENGLISH_LEVELS = {
    "2010-01": 100,
    "2014-01": 125,
    "2015-02": 150,
    "2015-08": 160,
    "2016-02": 180,
    "2018-06": 90,
    "2019-12": 200,
}
TABLES = {
    "price_paid": [*SALE_ROWS, SALE_ROWS[1]],
    "hpi_monthly": [
        *(
            (date.fromisoformat(f"{m}-01"), "england", *[v] * 6)
            for m, v in ENGLISH_LEVELS.items()
        ),
        (date(2010, 1, 1), "wales", 100, 100, 100, 100, None, 100),
        (date(2015, 2, 1), "wales", 120, 120, 120, 120, 0, 120),
    ],
    "postcode_areas": [
        ("LS", "", "England"),
        ("M", "", "England"),
        ("CF", "", "Wales"),
    ],
    "hpi_payloads": [
        document(
            1,
            1,
            [
                make_index_record("south-bank", "2014-01", 90, FlatMaisonette=100),
                make_index_record("south-bank", "2015-08", 1, FlatMaisonette=1),
                make_index_record("south-bank", "2015-08", 150, FlatMaisonette=155),
            ],
        ),
        document(
            2,
            2,
            [
                make_index_record("south-bank", "2015-08", 152, FlatMaisonette=160),
                make_index_record("north", "2015-02", "n/a"),
            ],
        ),
        document(3, 3, "<html>"),
    ],
    "postcode_pages": [
        document(
            1,
            1,
            make_html_table(
                ["Postcode Area", "Country", "County", "Discount", "A.`b`"],
                ["LS", "Wales", "Old", "9"],
                ["ls", "England", "Riding", "", "1"],
                ["M"],
            ),
        ),
        document(2, 1, "<p>"),
    ],
}

ENGLISH_MEAN = (0.2 + 0.5 + 0.1) / 3
FLAT = "flat/maisonette"
PLAIN, MIXED, BRIEF = (
    f"{name}, , mill lane, , teston, north, ls1 1aa"
    for name in ("plain", "mixed", "brief")
)
FLAT_ADDRESS = "flat, , mill lane, , teston, south bank, ls1 1aa"
WELSH_ADDRESS = "welsh, , mill lane, , cardon, west, cf1 1aa"
ENGLISH_SCENARIOS = {
    (1_000, 6): [0.2, 14 / 15, 0.5, 0.25],
    (1_000, 12): [0.2, 14 / 15, 0.5],
    (1_000, 24): [0.2, 14 / 15],
    (10_000, 6): [0.2, 0.5, 0.1, 0.25],
    (10_000, 12): [0.2, 0.5, 0.1],
    (10_000, 24): [0.2],
    (50_000, 6): [0.2, 0.5, 0.25],
    (50_000, 12): [0.2, 0.5],
    (50_000, 24): [0.2],
}
WITHOUT_COMPARABLES = (
    "plain2 gain2 flat2 welsh2 mixed4 brief2 letter2 month2 level2 blank1".split()
)

EXPECTED = {
    "sales_column_profile": [
        ("price", 31, 0, 0, 0, 11, 6),
        ("saon", 31, 1, 30, 0, 1, 0),
        ("county", 31, 0, 0, 1, 2, 9),
    ],
    "duplicate_registrations": [(PLAIN, "2015-02-10", 120_000, 2, 1, "plain2")],
    "bulk_purchases": [("ls1 1aa", "2015-02-10", 120_000, 2, 2, 2, -0.025)],
    "unmatched_postcode_prefixes": [("m1", 2, 1, "m", "england")],
    "approx_frequent_places": [("town", "teston", 27), ("town", "cardon", 4)],
    "exclusion_funnel": [
        (0, "all", 31, 0),
        (1, "address", 30, 1),
        (2, "repeat", 28, 2),
        (3, "pair", 24, 4),
        (4, "price", 22, 2),
        (5, "start", 21, 1),
        (6, "type", 19, 2),
        (7, "holding", 18, 1),
        (8, "indexed", 15, 3),
        (9, "resale", 5, 10),
        (10, "positive", 4, 1),
    ],
    "resale_exclusion_reasons": [
        ("blank1", "england", "2015-02-13", "no_address"),
        ("single1", "england", "2016-02-10", "no_ordinary_previous"),
        ("floor2", "england", "2015-02-11", "price"),
        ("mixed2", "england", "2013-09-30", "too_early"),
        ("other2", "england", "2015-02-12", "type"),
        ("brief2", "england", "2015-02-14", "held_briefly"),
        ("letter2", "unknown", "2015-02-10", "no_region"),
        ("month2", "england", "2013-10-01", "no_index_month"),
        ("level2", "wales", "2015-02-10", "no_discount"),
        ("gain2", "england", "2015-02-10", "not_positive"),
        ("plain2", "england", "2015-02-10", "counted"),
        ("flat2", "england", "2015-08-20", "counted"),
        ("mixed4", "england", "2015-02-20", "counted"),
        ("welsh2", "wales", "2015-02-10", "counted"),
    ],
    "index_coverage_gaps": [
        ("unknown", "2010-01-01", "hpi_detached", "no_region", 1, 0),
        ("unknown", "2015-02-01", "hpi_detached", "no_region", 0, 1),
        ("england", "2013-10-01", "hpi_detached", "no_month", 0, 1),
        ("wales", "2010-01-01", "hpi_flatmaisonette", "null_level", 1, 0),
        ("wales", "2015-02-01", "hpi_flatmaisonette", "zero_level", 0, 1),
    ],
    "mismatched_lag_audit": [
        ("mixed4", "england", "mixed3", "2014-01-15", "mixed1", "2010-01-15", 0.1)
    ],
    "unusable_documents": [
        ("index", 3, None, "invalid_json"),
        ("lookup", 2, None, "no_table"),
    ],
    "join_key_violations": [
        ("index", 1, "south-bank/2015-08", 2),
        ("lookup", 1, "ls", 2),
    ],
    "payload_field_census": [
        (f"ukhpi:{name}", kind, name, *counts)
        for name, kind, *counts in [
            ("refMonth_@value", "string", 5, 2, 1),
            ("refRegion_@id", "string", 5, 2, 1),
            ("housePriceIndex", "number", 4, 2, 0.8),
            ("housePriceIndex", "string", 1, 1, 0.2),
            ("housePriceIndexFlatMaisonette", "number", 4, 2, 0.8),
        ]
    ],
    "hpi_revisions": [("south-bank", "2015-08-01", 2, 1, 152, 150, 2)],
    "discount_segment_cube": [
        (0, "england", "detached", "f", 2015, 2, 0.15, 0.2),
        (0, "england", FLAT, "l", 2015, 1, 0.5, 0.55),
        (0, "wales", "detached", "f", 2015, 1, 0.3, 0.35),
        (13, None, None, "f", None, 3, 0.2, 0.25),
        (13, None, None, "l", None, 1, 0.5, 0.55),
        (15, None, None, None, None, 4, 0.275, 0.325),
    ],
    "discount_quarterly_trend": [
        ("england", "2015-01-01", 2, 0.15, 2, 0.15),
        ("england", "2015-04-01", 0, None, 2, 0.15),
        ("england", "2015-07-01", 1, 0.5, 3, ENGLISH_MEAN),
        ("wales", "2015-01-01", 1, 0.3, 1, 0.3),
    ],
    "discount_by_holding_period": [
        ("england", 1, 2, 0.3, 2, 0.3, (1.28 + 1.5) / 2),
        ("england", 5, 2, -0.025, 1, 0.2, 1.5),
        ("wales", 5, 1, 0.3, 1, 0.3, 1.2),
    ],
    "discount_by_value_decile": [
        ("england", 1, 1, 12_000, 12_000, 0.1, 0.1),
        ("england", 4, 1, 128_000, 128_000, 0.5, 0.5),
        ("england", 7, 1, 150_000, 150_000, 0.2, 0.2),
        ("wales", 1, 1, 120_000, 120_000, 0.3, 0.3),
    ],
    "discount_distribution": [
        (
            "england",
            "detached",
            2,
            0.15,
            0.1 / sqrt(2),
            0.105,
            0.125,
            0.15,
            0.175,
            0.195,
            0.199,
        ),
        ("england", FLAT, 1, 0.5, None, *[0.5] * 6),
        ("wales", "detached", 1, 0.3, None, *[0.3] * 6),
    ],
    "district_discount_ranking": [
        ("england", "south bank", 1, 0.5, None, ENGLISH_MEAN, 1),
        ("england", "north", 2, 0.15, 0.05, ENGLISH_MEAN, 2),
        ("wales", "west", 1, 0.3, None, 0.3, 1),
    ],
    "deepest_discounts": [
        ("england", 2015, 1, "flat2", FLAT_ADDRESS, 64_000, 128_000, 64_000, 0.5),
        ("england", 2015, 2, "plain2", PLAIN, 120_000, 150_000, 30_000, 0.2),
        ("england", 2015, 3, "mixed4", MIXED, 10_800, 12_000, 1_200, 0.1),
        ("wales", 2015, 1, "welsh2", WELSH_ADDRESS, 84_000, 120_000, 36_000, 0.3),
    ],
    "discount_rule_sensitivity": [
        (*scenario, region, len(discounts), mean(discounts))
        for scenario, english_discounts in ENGLISH_SCENARIOS.items()
        for region, discounts in [("england", english_discounts), ("wales", [0.3])]
    ],
    "discounts_local_index": [
        ("flat2", "south-bank", "district", 160_000, 0.6, 0.5),
        ("plain2", "north", "nation", 150_000, 0.2, 0.2),
        ("gain2", "north", "nation", 96_000, -0.25, -0.25),
        ("mixed4", "north", "nation", 12_000, 0.1, 0.1),
        ("welsh2", "west", "nation", 120_000, 0.3, 0.3),
    ],
    "comparable_sales_discount": [
        ("single1", 90_000, 2, (114_000 + 126_000) / 2, 0.25),
        *(
            (row["transaction_id"], row["price"], 0, None, None)
            for row in SALE_ROWS
            if row["transaction_id"] in WITHOUT_COMPARABLES
        ),
    ],
    "category_transition_discounts": [
        ("england", "a", "a", 1, 0.05, 1, 0.05, 0),
        ("england", "a", "b", 4, 0.3, 0.75, 1.1 / 3, 1.1 / 3 - 0.05),
        ("wales", "a", "b", 1, 0.3, 1, 0.3, None),
    ],
    "index_backtest": [("england", 1, 1, log(0.95), -log(0.95), -log(0.95), 1)],
    "post_sale_recovery": [
        ("plain2", "england", 0.2, "plain3", 12, 162_000, 0.125, 0.1)
    ],
    "quick_resale_chains": [
        ("plain2", PLAIN, "2015-02-10", 120_000, "plain3", "2016-02-10", 162_000, 2, 1),
        ("mixed2", MIXED, "2013-09-30", 90_000, "mixed3", "2014-01-15", 8_000, 2, 1),
        ("brief1", BRIEF, "2014-01-15", 100_000, "brief2", "2015-02-14", 90_000, 2, 1),
    ],
    "forced_resale_incidence": [
        ("england", 0, 7, 0, 0, 1, 0),
        ("england", 1, 4, 3, 1, 0, 0.75),
    ],
    "monthly_market_stats": [
        ("north", "2010-01-01", 7, 0, 100_000, None),
        ("north", "2013-09-01", 1, 1, None, None),
        ("north", "2013-10-01", 1, 1, None, None),
        ("north", "2014-01-01", 3, 0, 100_000, None),
        ("north", "2015-02-01", 9, 8 / 9, 114_000, None),
        ("north", "2015-08-01", 1, 0, 126_000, None),
        ("north", "2016-02-01", 2, 0.5, 162_000, 162 / 114 - 1),
    ],
    "property_valuations": [
        (PLAIN, "plain3", "2016-02-10", 162_000, "england", 180_000, 132_000),
        (MIXED, "mixed1", "2010-01-15", 100_000, "england", 200_000, 440_000 / 3),
        (WELSH_ADDRESS, "welsh1", "2010-01-15", 100_000, "wales", None, None),
    ],
    "forced_sale_stress_test": [
        # Homes bought in 2016 for 162,000 are worth 180,000, and half of that in the downturn.
        ("current", "england", 2016, 0, 1, 162_000, 2 / 3, 30_000, 30 / 162),
        ("downturn", "england", 2016, 0.5, 1, 162_000, 1, 96_000, 96 / 162),
    ],
    "regional_discount_summary": [
        ("england", ENGLISH_MEAN, ENGLISH_MEAN + 0.05),
        ("wales", 0.3, 0.35),
    ],
}
# For these long reports, compare only rows with an expected value at the given column index.
PARTIALLY_CHECKED_REPORTS = {
    "sales_column_profile": 0,
    "approx_frequent_places": 0,
    "discount_segment_cube": 0,
    "monthly_market_stats": 0,
    "property_valuations": 0,
    "forced_sale_stress_test": 2,
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    queries = all_queries()
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(lambda query: query(spark, folder).collect(), queries[name])
        for name in [*EXPECTED, "eligible_sale_legs", "resale_detail_export"]
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


def normalize_rows(rows):
    def format_value(value):
        return (
            f"{round(value, 7) + 0:.7f}"
            if isinstance(value, int | float)
            else str(value)
        )

    return sorted(list(map(format_value, row)) for row in rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_result_matches_hand_calculated_values(result_of, name):
    rows, key_idx = result_of(name), PARTIALLY_CHECKED_REPORTS.get(name)
    if key_idx is not None:
        rows = [
            row
            for row in rows
            if row[key_idx] in {expected[key_idx] for expected in EXPECTED[name]}
        ]
    assert normalize_rows(rows) == normalize_rows(EXPECTED[name])


def test_exported_resales_include_area_attributes(result_of):
    resales_by_id = {
        row.transaction_id: row for row in result_of("resale_detail_export")
    }
    assert set(resales_by_id) == {"plain2", "gain2", "flat2", "mixed4"}
    flat = resales_by_id["flat2"]
    assert (flat.county, flat.town_city, flat.discount) == ("testshire", "TESTON", 0.5)
    assert flat.area_attributes == ["a.`b`=1", "county=riding"]


def test_drawdown_ties_resolve_to_earliest_peak_and_trough(spark):
    levels = [100, 120, 120, 90, 0, None, 110, 120, 160, 120]
    rows = [("r", date(2000, n, 1), v, n, 20 - n, 0) for n, v in enumerate(levels, 1)]
    schema = (
        "region string, index_month date, hpi long, `up.` long, down long, none long"
    )
    assert normalize_rows(
        find_drawdowns(create_df(spark, rows, schema)).collect()
    ) == normalize_rows(
        [
            ("r", "hpi", 8, 0.25, "2000-02-01", "2000-04-01", "2000-08-01"),
            ("r", "up.", 10, 0, None, None, None),
            ("r", "down", 10, 9 / 19, "2000-01-01", "2000-10-01", None),
        ]
    )


def test_exclusion_funnel_counts_reconcile_with_other_reports(result_of):
    remaining = {row.stage: row.remaining for row in result_of("exclusion_funnel")}
    outcomes = [row.outcome for row in result_of("resale_exclusion_reasons")]
    assert remaining["holding"] == len(result_of("eligible_sale_legs"))
    assert remaining["resale"] == len(result_of("discounts_local_index"))
    assert remaining["positive"] == outcomes.count("counted")
    quarters = result_of("discount_quarterly_trend")
    assert remaining["positive"] == sum(row.resale_count for row in quarters)


def test_breakdowns_reconcile_with_regional_summary(result_of):
    summary = {
        row.region: row.discount for row in result_of("regional_discount_summary")
    }
    region_rollup = [
        row for row in result_of("discount_segment_cube") if row.rolled_up == 7
    ]
    baseline = [
        row for row in result_of("discount_rule_sensitivity") if row[:2] == (10_000, 12)
    ]
    for rows in (region_rollup, baseline):
        assert {row.region: row.discount for row in rows} == pytest.approx(summary)
    for region, discount in summary.items():
        periods = [
            row
            for row in result_of("discount_by_holding_period")
            if row.region == region
        ]
        discounts = [
            row.positive_discount for row in periods for _ in range(row.positive_count)
        ]
        assert mean(discounts) == pytest.approx(discount)
