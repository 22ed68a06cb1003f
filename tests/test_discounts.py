"""Tests for the discount job: a worked example with one synthetic address per rule, and end-to-end invariants."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, lower, rand, when

from tests.builders import (
    AREAS_SCHEMA,
    INDEX_SCHEMA,
    csv_line,
    create_df,
    make_html_table,
    make_index_record,
    make_sale,
)
from tests.compare import assert_same_rows, run_sql_definition
from undersold import (
    CORRECTED_RULES,
    DataFolder,
    DuplicateKeyError,
    Rules,
    cli,
    compute_discounts,
    prepare_sales,
    run_discount_job,
)
from undersold.functions.pricing import INDEX_SERIES
from undersold.operators.windows import SLICE
from undersold.plans.discounts import price_resales
from undersold.plans.enrich import Market
from undersold.plans.export import write_sorted_sales
from undersold.plans.sales import HISTORY_COLUMNS, clean_sales
from undersold.sources.schemas import SALES_SCHEMA
from undersold.updates.register import SalesRegister

AREA_ROWS = [
    ("LS", "Leeds", "England"),
    ("M", "Manton", "England"),
    ("CF", "Cardon", "Wales"),
]
INDEX_ROWS = [
    (date(2010, 1, 1), "england", 100, 100, 100, 100, 100, 80),
    (date(2013, 9, 1), "england", *[115] * 6),
    (date(2013, 10, 1), "england", *[120] * 6),
    (date(2014, 1, 1), "england", *[125] * 6),
    (date(2015, 2, 1), "england", 145, 150, 140, 130, 120, 160),
    (date(2010, 1, 1), "wales", 100, 100, 100, 100, None, 100),
    (date(2015, 2, 1), "wales", *[120] * 6),
]

PURCHASE = ("A", "2010-01-15", 100_000)


def make_resale(price, transfer_date="2015-02-10"):
    return "B", transfer_date, price


# For each home: (sale history, field overrides, expected discounts in chronological order).
HOME_CASES = {
    "plain": ([PURCHASE, make_resale(120_000)], {}, [0.2]),
    "gain": ([PURCHASE, make_resale(180_000)], {}, [-0.2]),
    "no change": ([PURCHASE, make_resale(150_000)], {}, [0.0]),
    "new build": ([PURCHASE, make_resale(160_000)], {"new_build": "Y"}, [0.2]),
    "twelve months": (
        [("A", "2014-01-15", 100_000), make_resale(90_000, "2015-02-14")],
        {},
        [],
    ),
    "month end": (
        [("A", "2014-01-30", 100_000), make_resale(90_000, "2015-02-28")],
        {},
        [0.25],
    ),
    "at the floor": ([PURCHASE, make_resale(10_000)], {}, []),
    "too early": ([PURCHASE, make_resale(90_000, "2013-09-30")], {}, []),
    "first day": ([PURCHASE, make_resale(102_000, "2013-10-01")], {}, [0.15]),
    "other type": ([PURCHASE, make_resale(120_000)], {"property_type": "O"}, []),
    "unknown type": ([PURCHASE, make_resale(120_000)], {"property_type": "X"}, []),
    "one letter": ([PURCHASE, make_resale(120_000)], {"postcode": "M1 1AA"}, []),
    "before the index": ([("A", "1995-06-01", 50_000), make_resale(120_000)], {}, []),
    "mixed lags": (
        [
            PURCHASE,
            make_resale(96_000, "2013-10-15"),
            ("A", "2014-01-15", 8_000),
            make_resale(11_000, "2015-02-20"),
        ],
        {},
        [0.2, -0.1],
    ),
    "adjacent only": (
        [
            ("A", "2010-01-15", 50_000),
            ("A", "2014-01-10", 100_000),
            make_resale(84_000),
        ],
        {"property_type": "S"},
        [0.25],
    ),
    "flat": ([PURCHASE, make_resale(60_000)], {"property_type": "F"}, [0.5]),
    "second region": ([PURCHASE, make_resale(84_000)], {"postcode": "CF1 1AA"}, [0.3]),
    "null level": (
        [PURCHASE, make_resale(84_000)],
        {"postcode": "CF1 1AA", "property_type": "F"},
        [],
    ),
    "wrong way": (
        [make_resale(100_000, "2013-10-15"), ("A", "2015-02-10", 90_000)],
        {},
        [],
    ),
    "single sale": ([make_resale(90_000)], {}, []),
    "no postcode": ([PURCHASE, make_resale(120_000)], {"postcode": None}, []),
    "null unit": ([PURCHASE, make_resale(120_000)], {"saon": None}, []),
}
SALE_ROWS = [
    make_sale(*sale_args, paon=name, **overrides)
    for name, (history, overrides, _) in HOME_CASES.items()
    for sale_args in history
]


@pytest.fixture
def example(spark):
    """Return the raw sales, price index and postcode lookup DataFrames."""
    inputs = [
        (SALE_ROWS, SALES_SCHEMA),
        (INDEX_ROWS, INDEX_SCHEMA),
        (AREA_ROWS, AREAS_SCHEMA),
    ]
    return [create_df(spark, rows, schema) for rows, schema in inputs]


@pytest.fixture
def raw_files(tmp_path):
    """Write the example data as the job's three input files and return their paths."""
    suffixes = ("Detached", "SemiDetached", "Terraced", "FlatMaisonette", "NewBuild")
    records = [
        make_index_record(
            region, month.strftime("%Y-%m"), headline, **dict(zip(suffixes, levels))
        )
        for month, region, headline, *levels in INDEX_ROWS
    ]
    contents = {
        "sales.csv": "\n".join(map(csv_line, SALE_ROWS)),
        "index.json": json.dumps({"meta": {}, "items": records}, indent=2),
        "areas.html": make_html_table(
            ["Postcode Area", "Postcode Area Name", "Country"], *AREA_ROWS
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    return [str(tmp_path / name) for name in contents]


def discounts_by_home(detail_df):
    discounts = {name: [] for name in HOME_CASES}
    for row in sorted(detail_df.collect(), key=lambda row: row.transfer_date):
        discounts[row.full_address.split(",")[0]].append(round(row.discount, 9))
    return discounts


def assert_example_summary(summary_df):
    assert {region: means for region, *means in summary_df.collect()} == {
        "england": pytest.approx([0.25, 0.30]),
        "wales": pytest.approx([0.30, 0.35]),
    }


def test_worked_example(example):
    raw_df, index_df, lookup_df = example
    detail_df, summary_df = compute_discounts(
        prepare_sales(raw_df), index_df, lookup_df
    )
    assert discounts_by_home(detail_df) == {
        name: expected for name, (*_, expected) in HOME_CASES.items()
    }
    assert_example_summary(summary_df)


def test_purchase_and_resale_select_index_series_independently(spark, example):
    _, index_df, lookup_df = example
    raw_df = create_df(
        spark,
        [make_sale(*PURCHASE, new_build="Y"), make_sale(*make_resale(150_000))],
        SALES_SCHEMA,
    )
    detail_df = compute_discounts(prepare_sales(raw_df), index_df, lookup_df).detail
    assert detail_df.select("hpi_lag", "hpi", "expected_price").collect() == [
        (80, 150, 187_500)
    ]


def test_corrected_rules_match_one_letter_areas_and_drop_mixed_lags(example):
    raw_df, index_df, lookup_df = example
    detail_df = compute_discounts(
        prepare_sales(raw_df), index_df, lookup_df, CORRECTED_RULES
    ).detail
    actual = discounts_by_home(detail_df)
    assert (actual["one letter"], actual["mixed lags"]) == ([0.2], [0.2])


def test_detail_preserves_extra_sales_and_lookup_columns(example):
    raw_df, index_df, lookup_df = example
    lookup_df = lookup_df.withColumn("county", lit("listed")).withColumn(
        "pop.", lit("9")
    )
    prepared_df = prepare_sales(raw_df)
    assert prepared_df.columns == [
        *raw_df.columns,
        "full_address",
        *HISTORY_COLUMNS,
        "transaction_id_lag",
    ]
    detail_df = compute_discounts(
        prepared_df.withColumn(SLICE, col("price")), index_df, lookup_df
    ).detail
    (wales_row,) = detail_df.filter("region = 'wales'").collect()
    extra_columns = ["town_city", "county", "postcode_area_name", "county_2", "pop."]
    assert [wales_row[name] for name in extra_columns] == [
        "TESTON",
        "testshire",
        "Cardon",
        "listed",
        "9",
    ]


def test_stricter_thresholds(example, tiny_slices):
    raw_df, index_df, lookup_df = example
    rules = Rules(price_floor=20_000, min_sales=3, forced_since=date(2014, 1, 1))
    actual = discounts_by_home(
        price_resales(clean_sales(raw_df), Market.checked(index_df, lookup_df), rules)
    )
    assert {name: values for name, values in actual.items() if values} == {
        "adjacent only": [0.25]
    }


def test_summary_is_invariant_to_row_order_duplicates_case_and_index_base(example):
    raw_df, index_df, lookup_df = example
    street = when(col("ppd_category") == "A", lower("street")).otherwise(col("street"))
    perturbed_df = (
        raw_df.union(raw_df)
        .orderBy(rand(1))
        .repartition(3)
        .withColumn("street", street)
    )
    rebased_index_df = index_df.withColumns(
        {name: col(name) * 2 for name in INDEX_SERIES}
    )
    assert_example_summary(
        compute_discounts(
            prepare_sales(perturbed_df), rebased_index_df, lookup_df
        ).summary
    )


def test_duplicate_join_keys_raise(spark, example):
    raw_df, index_df, lookup_df = example
    prepared_df = prepare_sales(raw_df)
    with pytest.raises(DuplicateKeyError, match="postcode lookup.*'ls'"):
        compute_discounts(
            prepared_df,
            index_df,
            lookup_df.union(create_df(spark, [("ls", "", "Wales")], AREAS_SCHEMA)),
        )
    mid_month_df = create_df(spark, [(date(2015, 2, 14), "wales")], INDEX_SCHEMA)
    with pytest.raises(DuplicateKeyError, match="price index.*wales / 2015-02-01"):
        compute_discounts(prepared_df, index_df.union(mid_month_df), lookup_df)


def test_error_lists_missing_columns(example):
    with pytest.raises(ValueError, match="raw sales: saon, county"):
        prepare_sales(example[0].drop("county", "saon"))
    prepared_df = prepare_sales(example[0]).drop("transaction_id_lag")
    with pytest.raises(ValueError, match="prepared sales: transaction_id_lag"):
        compute_discounts(prepared_df, *example[1:], CORRECTED_RULES)


def test_malformed_date_raises_even_for_excluded_sale(spark, tmp_path):
    path = str(tmp_path / "sales")
    create_df(
        spark, [*SALE_ROWS, make_sale("A", "2014-02-30", 1, saon=None)], SALES_SCHEMA
    ).write.parquet(path)
    with pytest.raises(Exception, match="Malformed sale date: 2014-02-30"):
        prepare_sales(spark.read.parquet(path)).collect()


def test_job_runs_from_raw_files_and_reuses_stored_tables(spark, raw_files, tmp_path):
    folder = str(tmp_path / "data")
    with pytest.raises(ValueError, match="lacks a table"):
        run_discount_job(spark, raw_files[0], None, None, folder)

    first_run = run_discount_job(spark, *raw_files, folder)
    assert_example_summary(first_run.summary)
    second_run = run_discount_job(spark, raw_files[0], None, None, folder)
    assert_same_rows(second_run.detail, first_run.detail)
    data = DataFolder(spark, folder)
    assert (data.index.version(), data.lookup.version(), data.discounts.version()) == (
        1,
        1,
        2,
    )


def test_job_reads_index_and_lookup_from_plain_parquet(
    spark, example, raw_files, tmp_path
):
    folder = tmp_path / "data"
    example[1].write.parquet(str(folder / "index"))
    pq.write_table(example[2].toArrow(), folder / "lookup")
    assert_example_summary(
        run_discount_job(spark, raw_files[0], None, None, str(folder)).summary
    )


@pytest.mark.parametrize(
    ("broken", "message"),
    [
        (csv_line(make_sale("A", "2010-01-15", "POA")), "Malformed sale price"),
        (csv_line(make_sale("A", "15/01/2010", 1)), "Malformed sale date"),
        (csv_line(make_sale(*PURCHASE)).rpartition(",")[0], "MALFORMED_RECORD"),
    ],
    ids=["price", "date", "short record"],
)
def test_job_fails_on_malformed_sale(spark, example, tmp_path, broken, message):
    data = DataFolder(spark, str(tmp_path))
    data.index.replace(example[1])
    data.lookup.replace(example[2])
    (tmp_path / "sales.csv").write_text(broken)
    with pytest.raises(Exception, match=message):
        run_discount_job(spark, str(tmp_path / "sales.csv"), None, None, str(tmp_path))


def test_export_is_globally_sorted_across_part_files(example, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_sorted_sales(clean_sales(example[0]), str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("part-*"))
    sort_keys = [
        (row["full_address"] or "", row["transfer_date"], row["transaction_id"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and len(sort_keys) == len(SALE_ROWS)
    assert sort_keys == sorted(sort_keys)


def test_cli_subcommands(spark, raw_files, small_tables, tmp_path, capsys):
    sales_path, payloads_path, pages_path = raw_files
    input_args = [
        "--sales",
        sales_path,
        "--payloads",
        payloads_path,
        "--pages",
        pages_path,
    ]
    cli.main(["run", *input_args, "--data-folder", str(tmp_path / "data")])
    assert "|wales  |0.3" in capsys.readouterr().out

    cli.main(["load", sales_path, str(tmp_path / "load"), "--strict"])
    assert f"|sales.csv|{len(SALE_ROWS)} " in capsys.readouterr().out

    cli.main(["query", "sales_clean", small_tables, "--out", str(tmp_path / "clean")])
    register = pq.read_table(f"{small_tables}/price_paid.parquet")
    assert pq.read_table(tmp_path / "clean").num_rows == register.num_rows

    changes_path, base_path = (
        f"{small_tables}/price_paid{suffix}.parquet" for suffix in ("_updates", "")
    )
    cli.main(
        ["apply-changes", str(tmp_path / "register"), changes_path, "--base", base_path]
    )
    merged_df = SalesRegister(spark, str(tmp_path / "register")).sales()
    assert_same_rows(merged_df, run_sql_definition(small_tables, "sales_updates_merge"))

    cli.main(["list"])
    assert "regional_discount_summary: The mean positive" in capsys.readouterr().out


def test_cli_load_reports_every_input_file(spark, tmp_path, capsys):
    for i in range(25):
        (tmp_path / "inbox" / str(i)).mkdir(parents=True)
        (tmp_path / "inbox" / str(i) / "a+b c%.csv").write_text(csv_line(SALE_ROWS[0]))
    cli.main(["load", str(tmp_path / "inbox"), str(tmp_path / "load")])
    stdout = capsys.readouterr().out
    assert all(f"|{i}/a+b c%.csv" in stdout for i in range(25))


def test_cli_reports_invalid_arguments(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run", "--sales", "sales.csv", "--data-folder", str(tmp_path)])
    assert "index lacks a table" in capsys.readouterr().err
