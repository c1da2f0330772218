"""Flatten arbitrarily nested JSON objects into paths, which fixed-depth Spark expressions cannot do."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from typing import TypeVar

Value = TypeVar("Value")

_SKELETON_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{}0]')


def flatten_skeleton(
    skeleton: str, values: Sequence[Value | None], object_marker: Value
) -> Iterator[tuple[str, Value]]:
    """Yield every ``(path, value)`` pair of a well-formed object, in document order.

    ``skeleton`` is the object's text with ``0`` in place of each of ``values``. Arrays are exploded,
    nulls are skipped, and a nested object yields ``object_marker`` followed by its members.
    """
    stack = list(reversed(_parse_skeleton(skeleton, values).items()))
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            yield path, object_marker
            stack += [
                (f"{path}.{key}", member) for key, member in reversed(value.items())
            ]
        elif isinstance(value, list):
            stack += [(path, element) for element in reversed(value)]
        elif value is not None:
            yield path, value


def _parse_skeleton(skeleton: str, values: Sequence[Value | None]) -> dict:
    """Rebuild the nested object with an explicit stack, since the standard decoder fails at the recursion limit."""
    value_iter, stack, key = iter(values), [[]], None
    for token in _SKELETON_TOKEN.findall(skeleton):
        if token[0] == '"':
            key = json.loads(token) if "\\" in token else token[1:-1]
        elif token in "]}":
            container = stack.pop()
            if len(stack) == 1:
                return container
        else:
            value = next(value_iter) if token == "0" else {} if token == "{" else []
            parent = stack[-1]
            if isinstance(parent, dict):
                parent[key] = value
            else:
                parent.append(value)
            if token != "0":
                stack.append(value)
    raise ValueError("the object does not end")
