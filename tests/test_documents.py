"""Tests for JSON payload and HTML table parsing. Malformed documents are synthetic."""

import html
import json
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    PAGES_SCHEMA,
    document,
    create_df,
    make_html_table,
    make_index_record,
)
from tests.compare import run_sql_definition
from undersold.plans.area_lookup import prepare_lookup
from undersold.plans.price_index import Period, prepare_index
from undersold.plans.run import DataFolder
from undersold.sources import json_records, json_text
from undersold.sources.html_tables import extract_html_table, read_html_table
from undersold.sources.queries import json_records_wide
from undersold.sources.schemas import PAYLOADS_SCHEMA


def payloads(spark, *texts):
    return create_df(spark, enumerate(texts), "id int, payload string")


def pages(spark, *texts):
    return create_df(spark, enumerate(texts), "id int, html string")


def test_extracts_first_object_list_in_document_order(spark):
    result = json_records.extract_json_records(
        payloads(
            spark,
            '{"z":[{"a":1}],"b":[{"a":2}]}',
            '{"x":[],"y":[1,{"a":0}],"r":[{"a":1,"a":2},null,{}]}',
            '{"p":1,"q":[{"a":0}],"p":[{"a":"Infinity","b":1e999}]}',
            ' [{"é":"\\ud800"}] ',
        )
    )
    assert [
        (*row[:-1], json.loads(row.record)) for row in sorted(result.rows.collect())
    ] == [
        (0, "z", 0, 1, {"a": 1}),
        (1, "r", 0, 1, {"a": 2}),
        (1, "r", 2, 0, {}),
        (2, "p", 0, 2, {"a": "Infinity", "b": float("inf")}),
        (3, None, 0, 1, {"é": "\ud800"}),
    ]


def test_rejected_payloads_are_reported_with_their_reason(spark, caplog):
    expected_reasons = {
        None: "null_payload",
        '[{"a":1}': "invalid_json",
        '[{"a":1}] x': "invalid_json",
        '[{"a":NaN}]': "invalid_json",
        "": "invalid_json",
        "[" * 200_000 + "]" * 200_000: "no_record_list",
        '[{"a":' + "[" * 200_000 + "}]": "invalid_json",
        "[1]": "no_record_list",
        "7": "no_record_list",
        '{"x":[]}': "no_record_list",
        '{"x":{"r":[{"a":1}]}}': "no_record_list",
    }
    result = json_records.extract_json_records(payloads(spark, *expected_reasons, "[]"))
    assert sorted(result.problems.collect()) == list(
        enumerate(expected_reasons.values())
    )
    assert (
        result.reported().isEmpty()
        and "5 document(s) gave no rows: invalid_json" in caplog.text
    )


def test_accepts_very_long_integers_and_deeply_nested_values(spark):
    long_integer = "7" * 4_301
    nested_json = '{"a":[' * 10_000 + "1" + "]}" * 10_000
    records = [
        f'{{"n":-{long_integer}}}',
        nested_json,
        f'{{"two":[{nested_json},{long_integer}]}}',
        '{"plain":1}',
    ]
    payloads_df = payloads(spark, f"[{','.join(records)}]")
    extracted = (
        json_records.extract_json_records(payloads_df)
        .rows.orderBy("position")
        .collect()
    )
    assert [row.record for row in extracted] == records
    fields = (
        json_records.flatten_json_records(payloads_df).orderBy("position").collect()
    )
    assert [(row.field, row.number_value, row.list_size) for row in fields] == [
        ("n", float("-inf"), None),
        ("_".join("a" * 10_000), 1, None),
        ("two", None, 2),
        ("plain", 1, None),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.recursive(
        st.none() | st.booleans() | st.integers() | st.floats(-9, 9) | st.text('a\\"é'),
        lambda children: st.lists(children, max_size=3)
        | st.dictionaries(st.text("ab"), children),
    ),
    st.integers(0, 40),
    st.sampled_from([None, "", ",", ":", "]", "}", "[", "{", '"a"', " ", "NaN"]),
)
def test_json_parsing_is_consistent_beyond_stdlib_limits(value, offset, replacement):
    text = json.dumps(value)
    if replacement is not None:
        text = text[:offset] + replacement + text[offset + 1 :]

    def round_trip(number):
        try:
            return json_text.dump(json_text.load(f"[{number},{text}]")).replace(
                number, "", 1
            )
        except ValueError:
            return None

    fast_path = round_trip("7")
    slow_path = round_trip("7" * 5_000)
    assert (fast_path and json.loads("[0" + fast_path[1:])) == (
        slow_path and json.loads("[0" + slow_path[1:])
    )


def test_strict_extraction_fails_on_a_rejected_payload(spark):
    def count_records(*texts):
        return json_records.extract_json_records(
            payloads(spark, *texts), strict=True
        ).rows.count()

    assert count_records("[]", "[{}]") == 1
    with pytest.raises(
        Exception, match=r'Rejected payload \(no_record_list\): \{"id":1\}'
    ):
        count_records("[{}]", "[1]")


def test_flattens_nested_records_into_typed_fields(spark):
    record = {
        "a": {"b": [[{"c": 1}]]},
        "m": [1, {"x": 2}],
        "e": [],
        "o": {},
        "n": None,
        "p_q": 1,
        "p": {"q": "2"},
        "": {"t": True},
        "half": "\ud800",
        "huge": 10**400,
    }
    fields_df = json_records.flatten_json_records(payloads(spark, json.dumps([record])))
    assert {row.field: row[3:] for row in fields_df.collect()} == {
        "a_b_c": ("number", None, 1.0, None, None),
        "m": ("list", None, None, 2, '[1,{"x":2}]'),
        "e": ("list", None, None, 0, "[]"),
        "n": ("null", None, None, None, None),
        "p_q": ("string", "2", None, None, None),
        "t": ("boolean", "true", None, None, None),
        "half": ("string", "\N{REPLACEMENT CHARACTER}", None, None, None),
        "huge": ("number", None, float("inf"), None, None),
    }


def test_wide_table_infers_column_types_without_data_loss(spark):
    records = [
        {"n": [1], "a.b": True, "mixed": 1},
        {"n": [], "N": "x", "mixed": [1, 2]},
        {"n": "2.5"},
        {"n": "n/a"},
        *[{"n": 0}] * 20,
    ]
    wide_df = json_records.records_to_table(payloads(spark, json.dumps(records)))
    assert wide_df.dtypes[2:] == [
        ("N", "string"),
        ("a.b", "boolean"),
        ("mixed", "string"),
        ("n_2", "double"),
        ("misfit_values", "string"),
    ]
    assert sorted(wide_df.collect())[:4] == [
        (0, 0, None, True, "1.0", 1.0, None),
        (0, 1, "x", None, "[1,2]", None, None),
        (0, 2, None, None, None, 2.5, None),
        (0, 3, None, None, None, None, '{"n":"n/a"}'),
    ]


def test_wide_table_selects_requested_fields_and_casts_numeric_strings(spark):
    payloads_df = payloads(
        spark, json.dumps([{"n": "2.5", "other": 1}, {"n": "3"}, {"n": 4}])
    )
    wide_df = json_records.records_to_table(payloads_df, keys=["n", "absent"])
    assert wide_df.dtypes[2:4] == [("n", "double"), ("absent", "string")]
    assert [row[2:] for row in sorted(wide_df.collect())] == [
        (n, None, None) for n in (2.5, 3, 4)
    ]


def test_keeps_all_series_from_latest_record_without_column_limit(spark, tmp_path):
    extra_series = {f"S{number:04d}": number for number in range(2_001)}
    older, newer = (
        make_index_record("wales", "2015-02", 1, **series)
        for series in ({"Gone": 1}, extra_series)
    )
    payloads_df = create_df(
        spark, [document(1, 1, [older]), document(2, 2, [newer])], PAYLOADS_SCHEMA
    )
    (index_row,) = (
        DataFolder(spark, str(tmp_path)).ensure_index(lambda: payloads_df).collect()
    )
    assert index_row[8:] == tuple(extra_series.values())
    wide_df = json_records.records_to_table(
        payloads_df.select("payload_id", "payload"), "ukhpi:house"
    )
    assert max(wide_df.collect())[4:-1] == tuple(extra_series.values())


def test_extra_headers_in_superseded_pages_add_no_columns(spark, tmp_path):
    html_tables = [
        make_html_table(
            ["Postcode Area", "Country", f"Note {number}"], ["LS", "England", number]
        )
        for number in range(2_002)
    ]
    pages_df = create_df(
        spark,
        [document(n, 1, table) for n, table in enumerate(html_tables)],
        PAGES_SCHEMA,
    )
    (area,) = DataFolder(spark, str(tmp_path)).ensure_lookup(lambda: pages_df).collect()
    assert area.asDict() == {
        "postcode_area": "ls",
        "country": "england",
        "note_2001": "2001",
    }


def test_wide_table_contains_all_flattened_values_in_namespace(spark, tables):
    rows_by_key = {row[:2]: row for row in json_records_wide(spark, tables).collect()}
    assert (
        len(rows_by_key) == run_sql_definition(tables, "json_records_extract").num_rows
    )
    for flat_row in run_sql_definition(tables, "json_records_flatten").to_pylist():
        namespace, _, name = flat_row["field"].partition(":")
        if namespace != "ukhpi":
            continue
        row = rows_by_key[flat_row["payload_id"], flat_row["position"]]
        actual = json.loads(row.misfit_values or "{}").get(flat_row["field"], row[name])
        if flat_row["kind"] == "string":
            assert actual == type(actual)(flat_row["text_value"])
        elif flat_row["list_size"]:
            assert json.loads(actual) == json.loads(flat_row["list_json"])
        else:
            assert actual == flat_row["number_value"]


def test_parses_irregular_html(spark):
    pages_df = pages(
        spark,
        "<!-- <table><tr><td>old</table> --><TABLE border=1><TR><TH>A<TH>B<TR><TD>1<TD>2</TABLE>",
        "<table><caption>No</caption><thead><tr><th title='a>b'> x\n<b>y</b>&nbsp;</th></thead>"
        "<tbody><tr><td>&wcirc;&#233; &amp;lt; &lt;td&gt;</td>stray</tr><tr></tr></tbody></table>",
        "<script>'<table><tr><td>no'</script><table><td>1 < 2<track><tr><td> ",
        "<table></table><table><tr><td>second</table>",
    )
    assert read_html_table(pages_df).orderBy("id").select(
        "header", "rows"
    ).collect() == [
        (["A", "B"], [["1", "2"]]),
        (["x y"], [["ŵé &lt; <td>"], []]),
        (["1 < 2"], [[None]]),
        (None, []),
    ]


def test_tables_round_trip_through_random_markup(spark):
    rng = random.Random(7)

    def render_element(tag, content):
        tag = rng.choice([tag, tag.upper()])
        attributes = rng.choice(["", " a=b", '\ntitle="<td>"', " x='</table>' y", " "])
        noise = rng.choice(["", "\n", "<!-- <tr><td>x -->"])
        closing_tag = rng.choice(["", f"</{tag}>", f"</{tag} >"])
        return f"<{tag}{attributes}>{content}{closing_tag}{noise}"

    def render_cell(text):
        escaped = html.escape(text or "").replace(
            " ", rng.choice([" ", "&nbsp;", "\t\r\n "])
        )
        wrapper = rng.choice(["{}", " {}\xa0", '<a href="/a>b"><B>{}</B></a>'])
        return render_element(rng.choice(["td", "th"]), wrapper.format(escaped))

    cell_values = [None, "LS", "a b", "<td>", "&amp;", "Ŵ & 'é'", "-->"]
    expected_tables = [
        [rng.choices(cell_values, k=rng.randrange(4)) for _ in range(rng.randint(1, 5))]
        for _ in range(300)
    ]
    markup = [
        render_element(
            "table",
            "".join(
                render_element("tr", "".join(map(render_cell, row))) for row in table
            ),
        )
        for table in expected_tables
    ]
    actual = read_html_table(pages(spark, *markup)).orderBy("id").collect()
    assert [[row.header, *row.rows] for row in actual] == expected_tables


def test_large_pages_and_payloads_are_not_truncated(spark):
    table = make_html_table(["n"], *([n] for n in range(30_000)), ["x" * 500_000])
    page = f"<!--{'-x' * 500_000}-->{table}"
    assert extract_html_table(pages(spark, page)).rows.count() == 30_001
    nested_json = '{"a":' * 400 + "1" + "}" * 400
    fields_df = json_records.flatten_json_records(
        payloads(spark, f"[{','.join([nested_json] * 300)}]")
    )
    assert [row.field for row in fields_df.collect()] == ["_".join("a" * 400)] * 300


def test_rows_are_padded_or_truncated_to_header_width(spark):
    page = make_html_table(["menu"]) + make_html_table(
        ["A", ""], ["1"], ["2", "3", "4"]
    )
    cells_df, problems_df = extract_html_table(pages(spark, page, None, "<p>"), index=1)
    assert sorted(problems_df.collect()) == [(1, "null_page"), (2, "no_table")]
    assert sorted(cells_df.collect()) == [
        (0, 1, 1, "A", "1"),
        (0, 1, 2, None, None),
        (0, 2, 1, "A", "2"),
        (0, 2, 2, None, "3"),
    ]


def test_index_keeps_latest_record_without_merging_older_fields(spark):
    responses = [
        document(9, 1, [make_index_record("wales", "2015-02", 1, Detached=1)]),
        document(1, 2, [make_index_record("wales", "2015-02", 2, Detached=2)]),
        document(
            2, 2, [make_index_record("wales", "2015-02", level) for level in (3, "4.5")]
        ),
        document(
            3,
            1,
            [
                make_index_record(region, "2015-02", "n/a")
                for region in ("Wales", "england")
            ],
        ),
        document(
            4,
            1,
            [make_index_record("wales", month, 5) for month in ("2015-01", "2015-03")],
        ),
    ]
    february = date(2015, 2, 1)
    index_df = prepare_index(
        create_df(spark, responses, PAYLOADS_SCHEMA),
        Period(february, february),
        ["wales", "Wales"],
    )
    assert sorted(row[:4] for row in index_df.collect()) == [
        ("Wales", february, None, None),
        ("wales", february, 4.5, None),
    ]


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2020, 1, 1), date(2019, 12, 1))


def test_stored_index_includes_extra_series_and_reports_rejected_records(
    spark, tmp_path, caplog
):
    records = [
        make_index_record("wales", "2015-02", 1, Cash=2, SA=3, DETACHED=4),
        make_index_record("wales", "2015-03", 1, CASH=5),
        make_index_record("wales", "2015-13", 1),
        make_index_record("wales", 201502, 1),
        {},
    ]
    payloads_df = create_df(
        spark, [document(1, 1, records), document(2, 1, "<html>")], PAYLOADS_SCHEMA
    )
    data_folder = DataFolder(spark, str(tmp_path))
    index_df = data_folder.ensure_index(lambda: payloads_df)

    assert index_df.columns[8:] == ["hpi_cash"]
    assert sorted(index_df.select("hpi_cash", "hpi_detached").collect()) == [
        (2, None),
        (5, None),
    ]
    assert prepare_index(payloads_df).columns == index_df.columns
    assert "4 unusable" in caplog.text
    assert set(data_folder.index_problems.read().collect()) == {
        (1, 2, "bad_month"),
        (1, 3, "no_month"),
        (1, 4, "no_region"),
        (2, None, "invalid_json"),
    }


def test_lookup_keeps_last_row_from_latest_page_per_area(spark, tmp_path):
    older_page = make_html_table(
        ["Postcode Area", "Postcode Area Name", "Country", "Pop. 2021"],
        ["LS", "Leeds", "England", "9"],
        ["CF", "Cardon", "Wales", "8"],
    )
    newer_page = make_html_table(
        ["COUNTRY", "postcode area", "Country"],
        ["X", "cf", "Y"],
        ["", "CF", "Y"],
        ["Z", "", "Y"],
    )
    contents = [older_page, newer_page, make_html_table(["Menu"]), "<p>", None]
    pages_df = create_df(
        spark,
        [document(9 - n, n + 1, text) for n, text in enumerate(contents)],
        PAGES_SCHEMA,
    )
    assert sorted(prepare_lookup(pages_df).collect()) == [
        ("cf", None, None),
        ("ls", "england", "9"),
    ]
    assert sorted(prepare_lookup(pages_df, keys=[]).collect()) == [
        ("cf", None),
        ("ls", "england"),
    ]

    data_folder = DataFolder(spark, str(tmp_path))
    assert data_folder.ensure_lookup(lambda: pages_df).columns == [
        "postcode_area",
        "country",
        "pop._2021",
    ]
    assert sorted(data_folder.page_problems.read().collect()) == [
        (5, "null_page"),
        (6, "no_table"),
        (7, "missing_headers"),
    ]
