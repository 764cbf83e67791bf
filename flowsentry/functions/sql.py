"""Helpers for quoting and combining Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a string literal. Braces are escaped too, or Spark would expand ``${name}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions) or 'true'})"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"
