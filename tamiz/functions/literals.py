"""Array and map literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal like `lit(list)`, but send it to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(mapping: Mapping[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(mapping)), "map<string, string>")
