"""JSON message encoding, permissive decoding and message classification.

A message value is one UTF-8 JSON object with the nine position fields.
Decoding parses every field as a ``VARIANT`` in one ``from_json`` pass, so
the JSON type of each field is known exactly (``5`` is an integer, ``5.0``
a decimal, ``5e0`` a double, ``"7.5"`` a string) and a field whose type does
not fit becomes null on its own, without nulling the rest of the row.
Plain messages, which nearly all are, need none of that care: Arrow parses them in
whole batches, at a fraction of the time. No Python runs per message.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadpulse import schemas

_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_STRING_FIELDS = ("orig", "dest", "link")
_NUMBER_FIELDS = ("t", "x", "s", "v")

# ---------------------------------------------------------------- encoding


def _number_text(c: Column) -> Column:
    """JSON text of a double: round-trip digits, NaN/Infinity tokens, or null.

    Negative zero is written with an exponent (``-0.0E0``) so that a parser
    reading plain decimals as exact decimals still keeps its sign.
    """
    text = c.cast("string")
    return F.coalesce(F.when(text == "-0.0", F.lit("-0.0E0")).otherwise(text), F.lit("null"))


def encode_value() -> Column:
    """UTF-8 JSON bytes of the nine position fields; nulls written as JSON null.

    Strings and integers go through ``to_json`` (escaping, unicode); doubles
    are appended as their exact text, so NaN and Infinity appear as the
    tokens ``NaN`` and ``Infinity`` rather than as quoted strings.
    """
    head = F.to_json(F.struct(*[F.col(c) for c in ("name", "dn", "orig", "dest", "link")]), {"ignoreNullFields": "false"})
    parts = [F.substr(head, F.lit(1), F.length(head) - 1)]
    for f in _NUMBER_FIELDS:
        parts += [F.lit(f',"{f}":'), _number_text(F.col(f))]
    parts.append(F.lit("}"))
    return F.concat(*parts).cast("binary")


# ---------------------------------------------------------------- decoding


def text_of(value: str | Column = "value") -> Column:
    """The value as text when it is valid UTF-8, else null."""
    v = F.col(value) if isinstance(value, str) else value
    s = v.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def _wrapped(text: Column, head: str, kind: str, tail: str) -> Column:
    """``text`` parsed as the value ``m`` of an object made by ``head`` and ``tail``, or null.

    The parser stops at the end of the first value it reads, so ``tail`` closes with
    a field ``z`` that is missed when the text ends early or goes on too long.
    """
    schema = f"m {kind}, z INT, corrupt STRING"
    whole = F.from_json(F.concat(F.lit(head), text, F.lit(tail)), schema, _PARSE_OPTIONS)
    sound = F.filter(F.array(whole), lambda w: w["corrupt"].isNull() & (w["z"] == 1))
    return F.get(sound, F.lit(0))["m"]


def parse(value: str | Column = "value", fields: list[str] | tuple[str, ...] = tuple(schemas.POSITION_COLUMNS)) -> Column:
    """Struct of the VARIANT ``fields``, or null when the text is not exactly one JSON object.

    White space around the object does not matter; text after it, a second object
    and single quotes do.
    """
    text = text_of(value)
    variants = ", ".join(f"{f}: VARIANT" for f in fields)
    found = _wrapped(text, '{"m":', f"STRUCT<{variants}>", ',"z":1}')
    # '{...},"m":{...}' would go on the wrapper, but is no list of one object
    alone = F.size(_wrapped(text, '{"m":[', "ARRAY<STRUCT<t: VARIANT>>", '],"z":1}')) == 1
    return F.when(~text.rlike(r'\}\s*,\s*"[mz]"\s*:') | alone, found)


def kind(field: Column) -> Column:
    """JSON type name of a parsed field (``STRING``, ``BIGINT``, ``DECIMAL(3,1)``, ``DOUBLE``, ``VOID``...)."""
    return F.schema_of_variant(field)


def _is_number(k: Column) -> Column:
    return k.rlike(_NUMBER_PATTERN)


def _is_integer(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS)


def fits(name: str, field: Column) -> Column:
    """True when a present, non-null field has a JSON type that fits the position schema."""
    k = kind(field)
    if name == "name":
        return (k == "STRING") | _is_number(k)
    if name == "dn":
        return _is_integer(k) & F.try_variant_get(field, "$", "int").isNotNull()
    if name in _STRING_FIELDS:
        return k == "STRING"
    return _is_number(k)


def typed_field(name: str, field: Column, value: Column) -> Column:
    """The field cast to its position type when it fits, else null."""
    target = schemas.POSITION[name].dataType
    if name == "name":
        k = kind(field)
        # A number is kept as the text it was written with.
        raw = F.regexp_extract(text_of(value), r'"name"\s*:\s*([-+.\w]+)', 1)
        return F.when(k == "STRING", field.cast("string")).when(_is_number(k), raw)
    return F.when(fits(name, field), F.try_variant_get(field, "$", target.simpleString()))


def decoded_columns(
    value: str | Column = "value", parsed: str = "_p", fields: list[str] | tuple[str, ...] = tuple(schemas.POSITION_COLUMNS)
) -> list[Column]:
    """Typed position columns from a column holding ``parse(value, fields)``.

    A message that is not a single JSON object (or not UTF-8, or empty)
    gives nulls only.
    """
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(parsed)
    return [F.when(p.isNotNull(), typed_field(f, p[f], v)).alias(f) for f in fields]


_SPACE = r"[ \t]*"
_STRING = r'(?:"[^"\\\x00-\x1F]*"|null)'
_INTEGER = r"(?:-?[1-9][0-9]{0,8}|0|null)"
# no negative number below 1, since variants drop the sign of -0.0
_NUMBER = r"(?:(?:-?[1-9][0-9]{0,14}|0)(?:\.[0-9]{1,17})?(?:[eE][-+]?[0-9]{1,2})?|null)"
_MEMBER = (
    rf'{_SPACE}"(?:(?:name|orig|dest|link)"{_SPACE}:{_SPACE}{_STRING}|[txsv]"{_SPACE}:{_SPACE}{_NUMBER}'
    rf'|dn"{_SPACE}:{_SPACE}{_INTEGER}){_SPACE}'
)
_PLAIN = rf"\A{_SPACE}\{{{_MEMBER}(?:,{_MEMBER}){{8}}\}}{_SPACE}\z"


def _plain_fields(value: str | Column, fields: list[str] | tuple[str, ...]) -> Column:
    """Typed struct of a message with nine members that all fit their fields as they are written, else null."""
    pattern, every = _PLAIN, to_arrow_schema(schemas.POSITION)
    wanted = pa.struct([every.field(f) for f in fields])

    # Both functions stand here so that workers get them with the job and need not import this library.
    def parse_lines(lines: pa.Array) -> pa.Array:
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")[0].as_buffer()
        try:
            table = arrow_json.read_json(
                pa.BufferReader(text),
                read_options=arrow_json.ReadOptions(use_threads=False, block_size=text.size + 1),
                parse_options=arrow_json.ParseOptions(explicit_schema=every, unexpected_field_behavior="error"),
            )
        except pa.ArrowInvalid:  # somewhere a key stands twice; the last one counts
            if len(lines) == 1:
                return pa.array([json.loads(lines[0].as_py())], pa.struct(every))
            half = len(lines) // 2
            return pa.concat_arrays([parse_lines(lines[:half]), parse_lines(lines[half:])])
        return table.to_struct_array().combine_chunks()

    def parse_batch(texts: pa.Array) -> pa.Array:
        plain = pc.fill_null(pc.match_substring_regex(texts, pattern), False)
        lines = texts.filter(plain)
        if not len(lines):
            return pa.nulls(len(texts), wanted)
        found = parse_lines(lines)
        picked = pa.StructArray.from_arrays([pc.struct_field(found, f) for f in fields], fields=list(wanted))
        places = pc.subtract(pc.cumulative_sum(plain.cast(pa.int32())), 1)
        return picked.take(pc.if_else(plain, places, None))

    schema = T.StructType([schemas.POSITION[f] for f in fields])
    return F.arrow_udf(parse_batch, schema)(text_of(value))


def decoded(value: str | Column = "value", fields: list[str] | tuple[str, ...] = tuple(schemas.POSITION_COLUMNS)) -> Column:
    """Struct of the typed position ``fields``, or null when the value is not a single JSON object in UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    found = F.filter(F.array(parse(v, fields)), lambda p: p.isNotNull())
    typed = F.transform(found, lambda p: F.struct(*[typed_field(f, p[f], v).alias(f) for f in fields]))
    return F.coalesce(_plain_fields(v, fields), F.get(typed, F.lit(0)))


STATUSES = ("empty", "malformed", "type", "missing", "ok")


def status(value: str | Column = "value", parsed: str = "_p") -> Column:
    """First quality status that applies: empty, malformed, type, missing, ok."""
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(parsed)
    present_unfit = [p[f].isNotNull() & ~F.is_variant_null(p[f]) & ~fits(f, p[f]) for f in schemas.POSITION_COLUMNS]
    any_unfit = present_unfit[0]
    for c in present_unfit[1:]:
        any_unfit = any_unfit | c

    def absent(f: str) -> Column:
        return p[f].isNull() | F.is_variant_null(p[f])

    return (
        F.when(v.isNull() | (F.length(v) == 0), "empty")
        .when(p.isNull(), "malformed")
        .when(any_unfit, "type")
        .when(absent("t") | absent("link"), "missing")
        .otherwise("ok")
    )


# ---------------------------------------------------------------- lenient decoding

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def _lenient_number(field: Column) -> Column:
    """A finite number, or one in quotes, as a double; else null."""
    k, text = kind(field), F.try_variant_get(field, "$", "string")
    quoted = F.when(text.rlike(_JSON_NUMBER), text.try_cast("double"))
    number = F.when(_is_number(k), F.try_variant_get(field, "$", "double")).when(k == "STRING", quoted)
    return F.when(F.abs(number) < float("inf"), number)


def lenient_fields(value: str | Column = "value") -> Column:
    """Struct of the nine position fields, or null when the text is neither one JSON object nor a list of one.

    A key that is missing is looked for without regard to case. Numbers may be
    quoted; NaN, infinities and whatever else does not fit become null.
    """
    text = text_of(value)
    in_list = text.rlike(r"\A\s*\[")
    lists = _wrapped(F.when(in_list, text).otherwise(F.concat(F.lit("["), text, F.lit("]"))), '{"m":[', "ARRAY<ARRAY<MAP<STRING, VARIANT>>>", '],"z":1}')
    one = (F.size(lists) == 1) & (F.size(F.get(lists, F.lit(0))) == 1)
    found = F.when(one, F.get(F.get(lists, F.lit(0)), F.lit(0)))

    def typed(keys: Column) -> Column:
        def field(name: str) -> Column:
            alike = F.map_values(F.map_filter(keys, lambda k, _: F.lower(k) == name))
            return F.when(F.map_contains_key(keys, name), keys[name]).otherwise(F.get(alike, F.lit(0)))

        def string(name: str) -> Column:
            return F.when(kind(field(name)) == "STRING", F.try_variant_get(field(name), "$", "string"))

        raw = F.regexp_extract(text, r'(?i)"name"\s*:\s*([-+.\w]+)', 1)
        dn = _lenient_number(field("dn"))
        made = {c: string(c) for c in _STRING_FIELDS} | {c: _lenient_number(field(c)) for c in _NUMBER_FIELDS}
        made["name"] = F.coalesce(string("name"), F.when(_is_number(kind(field("name"))), raw))
        made["dn"] = F.when(dn == F.floor(dn), dn.try_cast("int"))
        return F.struct(*[made[c].alias(c) for c in schemas.POSITION_COLUMNS])

    # nine members and nine values: each key stands once
    once = F.filter(F.array(_plain_fields(value, schemas.POSITION_COLUMNS)), lambda p: _all_present(p))
    # the lambda binds the parsed map, so a message is parsed once for all fields
    return F.coalesce(F.get(once, F.lit(0)), F.get(F.transform(F.filter(F.array(found), lambda m: m.isNotNull()), typed), F.lit(0)))


def _all_present(fields: Column) -> Column:
    present = fields.isNotNull()
    for name in schemas.POSITION_COLUMNS:
        present = present & fields[name].isNotNull()
    return present
