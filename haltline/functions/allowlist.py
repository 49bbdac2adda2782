"""Reading partner allow-lists: JSON arrays of provider names.

A list counts only when it is a valid JSON array whose elements are all
scalars.  Null, malformed text (single quotes included), a bare string,
JSON null, an object, or an array holding an object or array contribute
nothing.  String elements are decoded (JSON escapes) and lower-cased,
never trimmed.  Parsing is Spark's native JSON-to-variant parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; the parser alone ignores what follows a value."""
    parse = lambda before, after: F.call_function("try_parse_json", F.concat(F.lit(before), text, F.lit(after)))
    one = F.call_function("try_variant_get", parse("[", "]"), F.lit("$"), F.lit("array<variant>"))
    return F.coalesce(parse('{"v":', "}").isNotNull() & (F.size(one) == 1), F.lit(False))


def list_status(text: Column) -> Column:
    """Why a providers_list yields nothing, or 'ok'.

    One of: 'null', 'malformed', 'not_array', 'nested', 'empty', 'ok'.
    """
    v = F.call_function("try_parse_json", text)
    kind = F.call_function("schema_of_variant", v)
    arr = F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))
    kinds = F.transform(arr, lambda e: F.call_function("schema_of_variant", e))
    nested = F.exists(kinds, lambda k: k.startswith("OBJECT") | k.startswith("ARRAY"))
    has_string = F.exists(kinds, lambda k: k == F.lit("STRING"))
    is_array = kind.startswith("ARRAY")
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(v.isNull() | ~_is_json(text), F.lit("malformed"))
        .when(~is_array, F.lit("not_array"))
        .when(nested, F.lit("nested"))
        .when(~has_string, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def allowed_names(text: Column) -> Column:
    """Lower-cased string elements of a usable list; an empty array otherwise."""
    v = F.call_function("try_parse_json", text)
    arr = F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))
    strings = F.filter(arr, lambda e: F.call_function("schema_of_variant", e) == F.lit("STRING"))
    names = F.transform(
        strings, lambda e: F.lower(F.call_function("variant_get", e, F.lit("$"), F.lit("string")))
    )
    return F.when(list_status(text) == F.lit("ok"), names).otherwise(
        F.array().cast("array<string>")
    )
