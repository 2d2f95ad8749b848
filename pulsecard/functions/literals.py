"""Literal builders for query plans and SQL strings."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the SQL type ``data_type``.

    The literal is built in one call, and generated code references it instead of inlining it, so
    rerunning a plan with different values does not trigger recompilation.
    """
    return from_json(lit(json.dumps(value)), data_type)


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
