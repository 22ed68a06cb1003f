"""Per-document JSON ingestion steps that run inside Spark tasks.

These steps depend on a document's key order and handle arbitrary nesting depth. Spark's JSON
functions either sort keys or require a fixed schema, so the steps are implemented in Python.
"""

import json
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

from undersold.session import register_module_by_value
from undersold.sources.json_text import dump, load

register_module_by_value(__name__)

# Parsed JSON uses tens of times the memory of its source text, so limit the bytes parsed at once.
_SLICE_BYTES = 512 * 1024

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class RejectedPayloadError(ValueError):
    """Raised when no record list can be read from a payload. The message is the reason."""


def find_records(payload: str | None) -> tuple[str | None, list]:
    """Return the key and items of a payload's record list; a top-level list has key ``None``."""
    if payload is None:
        raise RejectedPayloadError("null_payload")
    try:
        document = load(payload)
    except ValueError:
        raise RejectedPayloadError("invalid_json") from None

    if document == []:
        return None, document
    candidates = document.items() if isinstance(document, dict) else [(None, document)]
    for key, value in candidates:
        match value:
            case [dict(), *_]:
                return key, value
    raise RejectedPayloadError("no_record_list")


def as_text(record: dict) -> dict:
    """Return a record's top-level field count and its JSON string."""
    return {"field_count": len(record), "record": dump(record)}


def as_fields(record: dict) -> dict:
    """Flatten a record into typed fields. If flattened names collide, the last value is kept."""
    fields = {}
    stack = [("", record)]
    while stack:
        path, node = stack.pop()
        match node:
            case [item]:
                stack.append((path, item))
            case dict():
                prefix = path and f"{path}_"
                stack.extend((prefix + key, node[key]) for key in reversed(node))
            case _:
                fields[_replace_lone_surrogates(path)] = _to_typed_value(node)
    return {"fields": list(fields.items())}


def parse_batches(
    batches: Iterator[pa.RecordBatch],
    describe: Callable[[dict], dict],
    parsed_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    """Replace ``payload`` with a ``parsed`` column of converted records or a rejection reason."""
    for batch in batches:
        for chunk in _split_batch(batch):
            payloads = chunk["payload"].to_pylist()
            parsed = pa.array(
                [_parse_payload(text, describe) for text in payloads], parsed_type
            )
            yield chunk.drop_columns(["payload"]).append_column("parsed", parsed)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of up to ``_SLICE_BYTES`` of payloads. A larger payload gets its own slice."""
    start = slice_bytes = 0
    for i, size in enumerate(
        pc.binary_length(batch["payload"]).fill_null(0).to_pylist()
    ):
        if i > start and slice_bytes + size > _SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, slice_bytes = i, 0
        slice_bytes += size
    yield batch.slice(start)


def _parse_payload(payload: str | None, describe: Callable[[dict], dict]) -> dict:
    try:
        list_key, items = find_records(payload)
        records = [
            {"position": position, **describe(item)}
            for position, item in enumerate(items)
            if isinstance(item, dict)
        ]
    except RejectedPayloadError as error:
        return {"problem": str(error)}
    return {
        "list_key": list_key and _replace_lone_surrogates(list_key),
        "records": records,
    }


def _to_typed_value(value: Any) -> dict:
    match value:
        case str():
            return {"kind": "string", "text_value": _replace_lone_surrogates(value)}
        case bool():
            return {"kind": "boolean", "text_value": json.dumps(value)}
        case float():
            return {"kind": "number", "number_value": value}
        case int() | Decimal():
            # Convert via str so an integer outside double range becomes infinity, not an error.
            return {"kind": "number", "number_value": float(str(value))}
        case list():
            return {"kind": "list", "list_size": len(value), "list_json": dump(value)}
    return {"kind": "null"}


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 can't encode."""
    return text if text.isascii() else _LONE_SURROGATE.sub("�", text)
