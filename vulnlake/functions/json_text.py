"""Whether a text is JSON, whatever fields it has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(body: Column | str) -> Column:
    """The one JSON value that makes up a text, as text; null if there is none or more follows it.

    The text is read as the first of two elements of an array.  The second is a number made
    from the text, so it is only found in its place if the text ends with its first value.
    """
    body = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(body).cast("string")
    values = F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), "array<string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(values) == 2) & (F.get(values, 1) == mark), F.coalesce(F.get(values, 0), F.lit("null")))


def is_json_object(body: Column | str) -> Column:
    """Whether a text is one JSON object; false for null."""
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce(json_value(body).isNotNull() & F.ltrim(F.translate(body, "\t\r\n", "   ")).startswith("{"), F.lit(False))
