"""Parse and serialize strict JSON with arbitrary nesting depth and integer length.

The standard library handles most inputs, but rejects deeply nested values and very long integers.
Those fall back to a slower path that uses an explicit stack and delegates only scalars to ``json``.
"""

import json
import re
from decimal import Decimal
from typing import Any

from undersold.session import register_module_by_value

register_module_by_value(__name__)

_WHITESPACE = re.compile(r"[ \t\n\r]*")


def load(text: str) -> Any:
    """Parse a JSON string, raising ``ValueError`` if any part of it is invalid."""
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except json.JSONDecodeError:
        raise
    except (ValueError, RecursionError):
        return _IterativeParser(text).read()


def dump(value: Any) -> str:
    """Serialize to compact JSON, including numbers that overflowed to infinity when parsed."""
    try:
        return json.dumps(value, separators=(",", ":"), allow_nan=False)
    except (ValueError, TypeError, RecursionError):
        return _dump_iteratively(value)


class _IterativeParser:
    """Non-recursive parser for a single JSON document. Integers are parsed as ``Decimal``."""

    def __init__(self, text: str) -> None:
        self._text = text
        self._at = _WHITESPACE.match(text).end()
        self._decoder = json.JSONDecoder(
            parse_int=Decimal, parse_constant=_reject_constant
        )

    def read(self) -> Any:
        root = []
        stack = [root]
        while len(stack) > 1 or not root:
            parent = stack[-1]
            if parent is not root and self._take(
                "}" if isinstance(parent, dict) else "]"
            ):
                stack.pop()
            elif isinstance(member := self._add_member(parent), dict | list):
                stack.append(member)
        self._require(self._at == len(self._text))
        return root[0]

    def _add_member(self, parent: dict | list) -> Any:
        self._require(not parent or self._take(","))
        if isinstance(parent, list):
            parent.append(self._start_value())
            return parent[-1]
        key = self._start_value()
        self._require(isinstance(key, str) and self._take(":"))
        parent[key] = self._start_value()
        return parent[key]

    def _start_value(self) -> Any:
        if self._take("{"):
            return {}
        if self._take("["):
            return []
        scalar, end = self._decoder.raw_decode(self._text, self._at)
        self._at = _WHITESPACE.match(self._text, end).end()
        return scalar

    def _take(self, token: str) -> bool:
        matched = self._text.startswith(token, self._at)
        self._at = _WHITESPACE.match(self._text, self._at + matched).end()
        return matched

    def _require(self, condition: bool) -> None:
        if not condition:
            raise ValueError(f"Invalid JSON at character {self._at}")


def _dump_iteratively(value: Any) -> str:
    def encode_if_scalar(item: Any) -> str | dict | list:
        if isinstance(item, dict | list):
            return item
        if isinstance(item, Decimal | float):
            return str(item).replace("inf", "1e999")
        return json.dumps(item)

    chunks, stack = [], [encode_if_scalar(value)]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            chunks.append(node)
            continue
        if isinstance(node, dict):
            brackets, members = "{}", [
                (f"{json.dumps(key)}:", node[key]) for key in node
            ]
        else:
            brackets, members = "[]", [("", item) for item in node]
        parts = [
            part
            for prefix, item in members
            for part in (",", prefix, encode_if_scalar(item))
        ]
        stack.extend(reversed([brackets[0], *parts[1:], brackets[1]]))
    return "".join(chunks)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
