"""Test address linkage on the sales register and on synthetic, transitively linked variants."""

from itertools import combinations

from tests.builders import create_df, make_sale
from tests.compare import run_sql_definition
from undersold.linkage.addresses import cluster_addresses
from undersold.linkage.queries import similar_address_pairs
from undersold.plans.sales import clean_sales
from undersold.sources.schemas import SALES_SCHEMA


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and max_edits):
        return len(a + b) <= max_edits
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    )


def test_similar_address_pairs_match_brute_force(spark, tables):
    sales = (
        run_sql_definition(tables, "sales_clean")
        .to_pandas()
        .dropna(subset="full_address")
    )
    expected = {
        (a, b, 1 if is_within_edit_distance(a, b, 1) else 2)
        for _, addresses in sales[sales.paon != ""]
        .groupby(["paon", "saon"])
        .full_address
        for a, b in combinations(sorted(set(addresses)), 2)
        if is_within_edit_distance(a, b, 2)
    }
    assert expected
    assert sorted(similar_address_pairs(spark, tables).collect()) == sorted(expected)


def test_clustering_is_transitive_and_does_not_match_on_empty_fields(spark):
    address_variants = [
        {"street": "A ROAD", "postcode": "LS1 1AA"},
        {"street": "B ROAD", "postcode": "ls11aa"},
        {"street": "BROAD", "postcode": "LS2 2BB"},
        {"street": "C ROAD", "postcode": "LS2 2BB"},
        {"street": "C ROAD", "postcode": "LS2 2BB", "saon": "FLAT 1"},
        {"street": "", "postcode": "", "district": "EAST"},
        {"street": "", "postcode": " ", "district": "WEST"},
        {"street": None},
    ]
    raw_df = create_df(
        spark,
        [make_sale("A", "2010-01-15", 1, **fields) for fields in address_variants],
        SALES_SCHEMA,
    )
    clusters = cluster_addresses(clean_sales(raw_df)).collect()
    assert sorted(row.cluster_size for row in clusters) == [1, 1, 1, 4, 4, 4, 4]
    canonical_address = "1, , a road, , teston, north, ls1 1aa"
    for row in clusters:
        assert row.cluster_address == (
            canonical_address if row.cluster_size == 4 else row.full_address
        )
