"""Literals for embedding small lookup tables in column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(items: Iterable[object], element_type: str) -> Column:
    """Build an array literal of any element type, including nested types; dictionaries become structs.

    The items are serialized to a single JSON string that Spark constant-folds into a literal, whereas
    ``lit`` would make several JVM calls per item.
    """
    return from_json(
        lit(json.dumps(list(items))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )
