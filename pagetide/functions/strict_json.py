"""Strict JSON parsing that accepts exactly one well-formed value.

``from_json`` stops after the first value and ignores trailing content. To detect this, the text is
parsed inside a wrapper that ends with a sentinel derived from the text's hash. The sentinel appears
in the expected position only if the text is exactly one complete value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    when,
    xxhash64,
)

from pagetide.functions.columns import with_column_evaluated_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_well_formed(text: Column) -> Column:
    """Check whether ``text`` is a single well-formed JSON value of any type. Never returns null."""
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    items = from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))


def is_object(text: Column) -> Column:
    """Check whether ``text`` is a single well-formed JSON object. Never returns null."""
    return text.rlike(r"\A[ \t\r\n]*\{") & is_well_formed(text)


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, data_type: str
) -> DataFrame:
    """Add a column of ``text`` parsed as ``data_type``, null on malformed JSON or type mismatch."""
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"sealed_items":['), text, lit(',null],"seal":"'), sentinel, lit('"}')
    )
    schema = f"sealed_items array<{data_type}>, seal string, damage string"
    parsed = from_json(
        wrapped_json,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"},
    )
    wrapper = col(col_name)
    items = wrapper["sealed_items"]
    is_valid = (
        wrapper["damage"].isNull() & (wrapper["seal"] == sentinel) & (size(items) == 2)
    )
    return with_column_evaluated_once(df, col_name, parsed).withColumn(
        col_name, when(is_valid, get(items, 0))
    )
