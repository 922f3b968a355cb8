"""Strict JSON field access on Spark's VARIANT type.

Change events arrive as JSON text whose fields are sometimes of the wrong
JSON type (a numeric id, a boolean written as a string, an object where a
string is expected).  Spark's ``from_json`` silently coerces most of these, so
the decoders here parse once into a VARIANT and look at the JSON type of each
field before converting it.  Everything stays inside JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON allows around a value.
JSON_SPACE = " \t\r\n"

_INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def elements(text: Column) -> Column:
    """VARIANT array of the JSON values at the start of ``text``, or null."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _single_value(text: Column, opener: str, closer: str, as_array: Column | None = None) -> Column:
    """VARIANT of ``text`` when it holds exactly one JSON value that starts
    with ``opener`` and ends with ``closer``, else null.

    ``try_parse_json`` stops at the end of the first value and ignores what
    follows, so the text is parsed as the only element of an array.  Trailing
    content can then only pass by closing that array early with a "]"; texts
    that contain a "]" are also parsed as the value of an object, which such
    content cannot close as well.  Only a single value followed by nothing
    but white space passes.
    """
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    as_array = elements(text) if as_array is None else as_array
    as_member_ok = F.when(
        text.contains("]"), F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    ).otherwise(F.lit(True))
    single = (
        trimmed.startswith(opener)
        & trimmed.endswith(closer)
        & as_array.isNotNull()
        & F.try_variant_get(as_array, "$[1]", "variant").isNull()
        & as_member_ok
    )
    return F.when(single, F.try_variant_get(as_array, "$[0]", "variant"))


def json_object(text: Column, parsed: Column | None = None) -> Column:
    """VARIANT of ``text`` when it holds exactly one JSON object, else null.

    ``parsed`` is a column with the :func:`elements` of the text.  Without it
    Spark parses the text again for each of the checks.
    """
    return _single_value(text, "{", "}", parsed)


def json_array(text: Column) -> Column:
    """VARIANT of ``text`` when it holds exactly one JSON array, else null."""
    return _single_value(text, "[", "]")


def member(obj: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL null when the field is absent."""
    return F.try_variant_get(obj, path, "variant")


def kind(value: Column) -> Column:
    """JSON type of a VARIANT as the leading word of its schema: STRING,
    BIGINT (or INT, SMALLINT, TINYINT), DECIMAL, DOUBLE, BOOLEAN, VOID (JSON
    null), OBJECT or ARRAY; SQL null when the field is absent."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def is_integer(k: Column) -> Column:
    return k.isin(*_INT_KINDS)


def absent_or_null(k: Column) -> Column:
    return k.isNull() | (k == "VOID")


def is_scalar(k: Column) -> Column:
    return k.isin("STRING", "DECIMAL", "DOUBLE", "FLOAT", "BOOLEAN", *_INT_KINDS)


# Everything up to the next number outside a string, and that number.
_TO_NUMBER = r'((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)?'


def quote_numbers(text: Column) -> Column:
    """JSON ``text`` with every number turned into a string of its characters."""
    marked = F.regexp_replace(text, _TO_NUMBER, "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def as_text(value: Column, k: Column, written: Column | None = None) -> tuple[Column, Column]:
    """A text field: strings as given, numbers and booleans as their JSON text.

    A VARIANT holds a number's value and not how it was written; ``written``
    is the text of a number with a fraction or exponent.
    Returns ``(value, bad)``; objects and arrays are bad.
    """
    text = F.when(is_scalar(k), F.try_variant_get(value, "$", "string"))
    if written is not None:
        text = F.when(k.isin("DECIMAL", "DOUBLE", "FLOAT"), written).otherwise(text)
    return text, k.isin("OBJECT", "ARRAY")


def as_flag(value: Column, k: Column) -> tuple[Column, Column]:
    """A boolean: true/false or the strings "true"/"false"; absent is false."""
    text = F.try_variant_get(value, "$", "string")
    flag = (
        F.when(absent_or_null(k), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
        .when((k == "STRING") & text.isin("true", "false"), text == "true")
    )
    return flag, flag.isNull()


def as_long(value: Column, k: Column, default: int | None = 0) -> tuple[Column, Column]:
    """A 64-bit integer: a JSON integer or a string of digits.

    Absent or null gives ``default``; anything else (fractions, booleans,
    objects, digits beyond 64 bits) is bad.
    """
    text = F.try_variant_get(value, "$", "string")
    number = (
        F.when(absent_or_null(k), F.lit(default).cast("long"))
        .when(is_integer(k), F.try_variant_get(value, "$", "long"))
        .when((k == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("long"))
    )
    bad = number.isNull() & ~absent_or_null(k) if default is None else number.isNull()
    return number, bad


def as_double(value: Column, k: Column) -> tuple[Column, Column]:
    """A number read as double: any JSON number or a string of digits;
    absent or null reads as 0."""
    text = F.try_variant_get(value, "$", "string")
    number = (
        F.when(absent_or_null(k), F.lit(0.0))
        .when(k.isin("DECIMAL", "DOUBLE", "FLOAT", *_INT_KINDS), F.try_variant_get(value, "$", "double"))
        .when((k == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("double"))
    )
    return number, number.isNull()


def as_int32(value: Column, k: Column) -> tuple[Column, Column]:
    """A JSON integer within 32-bit range; absent or null gives null."""
    number = F.when(is_integer(k), F.try_variant_get(value, "$", "int"))
    bad = ~absent_or_null(k) & number.isNull()
    return number, bad


def excerpt(text: Column, chars: int = 200) -> Column:
    """The first ``chars`` characters, invalid UTF-8 replaced by U+FFFD."""
    return F.substring(F.make_valid_utf8(text), 1, chars)


# ------------------------------------------------------------ field specs
#
# A spec lists (output name, JSON path, rule).  Rules: "text", "flag",
# "long0" (absent reads 0), "double0", "int32", "object" (an object or absent;
# the VARIANT is returned).

def decode_fields(df, obj_col: str, keep: list[str], spec: list[tuple[str, str, str]], raw_col: str | None = None):
    """Typed fields of the JSON object VARIANT ``obj_col`` plus ``_bad``.

    ``raw_col`` has the JSON text, from which text fields take odd numbers as written.

    The work is staged in three projections (field VARIANT, JSON kind, typed
    value) so that each expression stays small enough for code generation and
    every field is extracted once.
    """
    from pyspark.sql import functions as F

    obj = F.col(obj_col)
    members = [member(obj, path).alias(f"_v{i}") for i, (_, path, _) in enumerate(spec)]
    raw = [F.col(raw_col).alias("_raw")] if raw_col else []
    staged = df.select(*keep, *raw, obj.isNull().alias("_missing"), *members)
    kinds = [kind(F.col(f"_v{i}")).alias(f"_k{i}") for i in range(len(spec))]
    staged = staged.select(*keep, *(["_raw"] if raw else []), "_missing", *[f"_v{i}" for i in range(len(spec))], *kinds)
    values = []
    bad = F.col("_missing")
    for i, (name, path, rule) in enumerate(spec):
        v, k = F.col(f"_v{i}"), F.col(f"_k{i}")
        if rule == "text":
            value, wrong = as_text(v, k, F.get_json_object(quote_numbers(F.col("_raw")), path) if raw else None)
        elif rule == "flag":
            value, wrong = as_flag(v, k)
        elif rule == "long0":
            value, wrong = as_long(v, k, default=0)
        elif rule == "double0":
            value, wrong = as_double(v, k)
        elif rule == "int32":
            value, wrong = as_int32(v, k)
        elif rule == "object":
            value, wrong = F.when(k == "OBJECT", v), ~(absent_or_null(k) | (k == "OBJECT"))
        else:
            raise ValueError(f"unknown rule {rule!r}")
        bad = bad | F.coalesce(wrong, F.lit(False))
        values.append(value.alias(name))
    return staged.select(*keep, *values, bad.alias("_bad"))


def keep_where(df, flag_col: str):
    """Rows whose boolean column ``flag_col`` is true.

    A plain filter on a decoded flag is pushed below the decoding projections
    with every field expression copied into it, which doubles the parsing work
    and outgrows code generation.  Exploding a one-element (or empty) array
    keeps the flag computed once, in the projection that defines it.
    """
    from pyspark.sql import functions as F

    one = F.when(F.col(flag_col), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.withColumn("_keep", F.explode(one)).drop("_keep")
