"""Helpers for safely building SQL expressions."""

import json
import re
from collections.abc import Iterable, Sequence
from typing import Any

_PLAIN_TEXT = re.compile(r"[\w ,.-]*", re.ASCII)


def string_literal(text: str) -> str:
    """Build a string literal, hex-encoding text with special characters to prevent unescaping or substitution."""
    if _PLAIN_TEXT.fullmatch(text):
        return f"'{text}'"
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def array_literal(values: Iterable[Any], element_type: str) -> str:
    """Build a JSON-encoded array literal, which the optimizer decodes once per query."""
    return f"from_json({string_literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, but it
    does not push a filter below a generator whose output the filter references.
    """
    return f"explode(array({expression}))"


def isolate_codegen(expression: str) -> str:
    """Wrap an expression so its projection compiles separately into small methods. The value is unchanged.

    Whole-stage code generation would fuse an expression over 33 columns with adjacent operators into one method
    of more than 8,000 bytes. The JVM never JIT-compiles such a method, so the stage runs at a third of its
    normal speed. A projection that contains a lambda, even one that is never called, is not fused.
    """
    return f"IF(forall(array(), unused -> true), {expression}, NULL)"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(f'({condition})' for condition in dict.fromkeys(conditions)) or 'false'})"


def indexes_where(conditions: Sequence[str]) -> str:
    """Build an array of the 0-based indexes of the conditions that are true for a row."""
    indexes = ", ".join(
        f"IF({condition}, {index}, -1)" for index, condition in enumerate(conditions)
    )
    return f"array_remove(CAST(array({indexes}) AS ARRAY<INT>), -1)"


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    partition = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition} {order} {frame})"
