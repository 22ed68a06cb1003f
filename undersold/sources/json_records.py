"""Extract tables from a column of JSON responses whose schema isn't known in advance.

The input has a ``payload`` column of JSON strings; its other columns identify the response and
are passed through. Records come from a top-level list, or the first list of objects in a top-level
object. Nested keys are joined with ``_``, and single-element lists are unwrapped.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    format_string,
    inline_outer,
    lit,
    map_filter,
    nullif,
    raise_error,
    struct,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from undersold.functions.text import try_parse_decimal
from undersold.operators.frames import spread, disambiguate_names, with_costly_column
from undersold.session import materialize, stage, configure_text_batch_size
from undersold.sources import json_walk
from undersold.sources.extraction import ExtractionResult

TYPE_MISMATCH_COLUMN = "misfit_values"

_VALUE_SCHEMA = "struct<kind:string,text_value:string,number_value:double,list_size:int,list_json:string>"


def parse_records(payloads: DataFrame) -> DataFrame:
    """Return one row per record, with its ``position`` and a map of its flattened ``fields``.

    A rejected payload produces a single row with a null position and the reason in ``problem``:
    ``null_payload``, ``invalid_json`` or ``no_record_list``.
    """
    return _parse_payloads(
        payloads, json_walk.as_fields, f"fields:map<string,{_VALUE_SCHEMA}>"
    )


def extract_json_records(payloads: DataFrame, strict: bool = False) -> ExtractionResult:
    """Extract one row per record: its ``position``, ``list_key``, ``field_count`` and JSON string.

    Rejected payloads are returned in ``problems``, or fail the job if ``strict`` is set.
    """
    parsed = _parse_payloads(
        payloads, json_walk.as_text, "field_count:int,record:string"
    )
    if strict:
        payload_key = to_json(struct(*payloads.drop("payload").columns))
        error = raise_error(
            format_string("Rejected payload (%s): %s", "problem", payload_key)
        )
        parsed = parsed.withColumn("problem", when(col("problem").isNotNull(), error))
    parsed = stage(parsed, "json-records")
    return ExtractionResult(accepted_records(parsed), rejected_payloads(parsed))


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``parse_records`` to successfully parsed records."""
    return parsed.where(col("problem").isNull()).drop("problem")


def rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``parse_records`` to rejected payloads, each with its ``problem``."""
    id_columns = parsed.columns[: parsed.columns.index("problem")]
    return parsed.where(col("problem").isNotNull()).select(*id_columns, "problem")


def flatten_json_records(payloads: DataFrame) -> DataFrame:
    """Return one row per record and ``field``, with the field's ``kind`` and typed value."""
    records = accepted_records(parse_records(payloads))
    id_columns = records.drop("list_key", "fields").columns
    fields = records.select(*id_columns, explode("fields").alias("field", "value"))
    return fields.select(*id_columns, "field", "value.*")


def records_to_table(
    payloads: DataFrame,
    prefix: str = "",
    type_threshold: float = 0.9,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per record and one column per field, inferring the schema from all records.

    Missing fields, JSON nulls and empty lists all become null. A field that mostly holds numbers
    (quoted or unquoted) or booleans gets that type; any other is a string, with lists serialized
    as JSON. Values that don't match their column's type are stored in ``TYPE_MISMATCH_COLUMN`` as
    a JSON object keyed by field name, so an occasional ``"n/a"`` is preserved without widening
    the column to string.

    Args:
        payloads: The JSON responses.
        prefix: Only fields whose names start with this prefix are kept.
        type_threshold: The minimum fraction of a field's values that must match a type to infer it.
        keys: The fields to select as columns, in order. Defaults to all observed fields.
    """
    selected_fields = map_filter("fields", lambda field, _: field.startswith(prefix))
    if keys is not None:
        selected_fields = map_filter(
            selected_fields, lambda field, _: field.isin(list(keys))
        )
    records = accepted_records(parse_records(payloads)).drop("list_key")
    records = materialize(records.withColumn("fields", selected_fields))
    kinds = _infer_kinds(records, type_threshold)
    if keys is not None:
        kinds = {field: kinds.get(field) for field in keys}

    def convert_fields(kind: str) -> Column:
        reader = _TYPED_READERS.get(kind, _coerce_to_string)
        return transform_values("fields", lambda _, value: reader(value)).alias(kind)

    def is_type_mismatch(field: Column, text: Column) -> Column:
        is_invalid_number, is_invalid_boolean = (
            field.isin([name for name in kinds if kinds[name] == kind])
            & values[kind][field].isNull()
            for kind in _TYPED_READERS
        )
        return (is_invalid_number | is_invalid_boolean) & text.isNotNull()

    # Convert values once per type, so each column is just a map lookup however wide the table is.
    id_columns = records.drop("fields").columns
    values = col("values")
    converted = struct(*map(convert_fields, [*_TYPED_READERS, "text"]))
    typed_records = with_costly_column(records, "values", converted)
    columns = [
        values[kinds[field] or "text"][field].alias(name)
        for field, name in zip(
            kinds, disambiguate_names(kinds, taken=[*id_columns, TYPE_MISMATCH_COLUMN])
        )
    ]
    mismatches = nullif(
        to_json(map_filter(values["text"], is_type_mismatch)), lit("{}")
    )
    return typed_records.select(
        *id_columns, *columns, mismatches.alias(TYPE_MISMATCH_COLUMN)
    )


def string_value(value: Column) -> Column:
    """Return a flattened field's text, or null if it isn't a JSON string."""
    return when(value["kind"] == "string", value["text_value"])


def number_value(value: Column) -> Column:
    """Return a flattened field as a double, or null if it isn't a quoted or unquoted number."""
    return coalesce(value["number_value"], try_parse_decimal(value["text_value"]))


def boolean_value(value: Column) -> Column:
    """Return a flattened field as a boolean, or null if it isn't a JSON boolean."""
    return when(value["kind"] == "boolean", value["text_value"] == "true")


_TYPED_READERS = {"number": number_value, "boolean": boolean_value}


def _coerce_to_string(value: Column) -> Column:
    list_json = when(value["list_size"] > 0, value["list_json"])
    return coalesce(
        value["text_value"], value["number_value"].cast("string"), list_json
    )


def _infer_kinds(records: DataFrame, type_threshold: float) -> dict[str, str | None]:
    """Map each field, sorted by name, to its inferred type: number, boolean or ``None``."""
    value = col("value")
    is_present = (value["kind"] != "null") & ~value["list_size"].eqNullSafe(0)
    candidate_kinds = [
        when(
            avg(when(is_present, reader(value).isNotNull()).cast("int"))
            >= type_threshold,
            kind,
        )
        for kind, reader in _TYPED_READERS.items()
    ]
    fields = records.select(explode("fields").alias("field", "value"))
    return dict(
        sorted(fields.groupBy("field").agg(coalesce(*candidate_kinds)).collect())
    )


def _parse_payloads(
    payloads: DataFrame, describe: Callable[[dict], dict], fields_ddl: str
) -> DataFrame:
    """Parse payloads and apply ``describe`` to each record; ``fields_ddl`` is its output schema."""
    parsed_type = DataType.fromDDL(
        f"struct<problem:string,list_key:string,records:array<struct<position:int,{fields_ddl}>>>"
    )
    configure_text_batch_size(payloads.sparkSession)
    id_schema = payloads.drop("payload").schema
    parsed = spread(payloads).mapInArrow(
        partial(
            json_walk.parse_batches,
            describe=describe,
            parsed_type=to_arrow_type(parsed_type),
        ),
        StructType([*id_schema, StructField("parsed", parsed_type)]),
    )
    exploded = parsed.select(
        *id_schema.names,
        "parsed.problem",
        "parsed.list_key",
        inline_outer("parsed.records"),
    )
    return exploded.where(col("problem").isNotNull() | col("position").isNotNull())
