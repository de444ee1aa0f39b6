"""Column expressions for raw payloads: UTF-8 text, JSON validity and kind.

All of these are built-in Spark expressions, so they run inside the JVM on
whole batches and work the same on batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(value: str | Column) -> Column:
    """The bytes as text when they are valid UTF-8; null when not, or when null."""
    text = _c(value).cast("string")
    return F.when(_is_valid_utf8(text), text)


def document_text(value: str | Column) -> Column:
    """Text to parse as a JSON document: the UTF-8 text of the bytes, null for a null
    value, and ``{}`` (a document of nulls) for bytes that are not UTF-8 and for text
    that is not exactly one JSON object. The JSON reader by itself would ignore what
    follows a complete document, and take the first element of an array."""
    v = _c(value)
    text = v.cast("string")
    start = F.ltrim(text, F.lit(" \t\n\r"))
    return (F.when(v.isNull(), F.lit(None))
            .when(_is_valid_utf8(text) & ((start == "") | (start.startswith("{") & one_value(text))), text)
            .otherwise(F.lit("{}")))


# Options that make document parsing strict JSON: no single-quoted strings and no
# NaN or Infinity literals (Spark's JSON reader accepts both by default).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(value: str | Column, schema: T.StructType | str) -> Column:
    """The payload parsed as a JSON document with ``schema``.

    Null, empty or blank text gives null; bytes that are not UTF-8, or text that is not
    strict JSON or not an object, give a document of nulls. Keys match
    case-sensitively, unknown keys are ignored, and a wrongly typed value nulls only
    its own field. In an array of objects, at any depth, an element that is no object
    becomes a null slot.
    """
    text = document_text(value)
    parsed = F.from_json(text, schema, STRICT_JSON)
    if not _object_arrays(schema):
        return parsed
    # A lambda over one element keeps Spark from parsing once for each mention of the document.
    return F.transform(F.array(parsed), lambda doc: F.when(
        doc.isNotNull() & _lacks_array(doc, schema), _parse_elements(text, schema)).otherwise(doc))[0]


def _object_arrays(schema: T.StructType | str) -> dict[str, T.StructType]:
    """The element types of the arrays of objects directly in ``schema``."""
    return {f.name: f.dataType.elementType for f in getattr(schema, "fields", ())
            if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType)}


def _lacks_array(doc: Column, schema: T.StructType) -> Column:
    """True when an array of objects is null at some depth: missing, or dropped by the JSON
    reader, which nulls the whole array for one element that is no object."""
    found = F.lit(False)
    for name, element in _object_arrays(schema).items():
        found |= doc[name].isNull()
        if _object_arrays(element):
            found |= F.exists(doc[name], lambda e: e.isNotNull() & _lacks_array(e, element))
    return found


def _parse_elements(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed with each element of its arrays of objects read by itself."""
    arrays = _object_arrays(schema)
    texts = T.ArrayType(T.StringType())
    loose = T.StructType([T.StructField(f.name, texts if f.name in arrays else f.dataType) for f in schema.fields])

    def slots(doc: Column, name: str) -> Column:
        # Text alone doesn't tell an object from a string that holds one.
        kinds = F.from_json(text, T.StructType([T.StructField(name, T.ArrayType(T.VariantType()))]), STRICT_JSON)[name]
        return F.transform(doc[name], lambda e, i: F.when(
            F.coalesce(F.schema_of_variant(F.get(kinds, i)).startswith("OBJECT"), e.startswith("{")), _parse_elements(e, arrays[name])))

    parsed = F.from_json(text, loose, STRICT_JSON)
    if not arrays:
        return parsed
    return F.transform(F.array(parsed), lambda doc: F.struct(*[
        (slots(doc, f.name) if f.name in arrays else doc[f.name]).alias(f.name) for f in schema.fields]))[0]


def _is_valid_utf8(text: Column) -> Column:
    return F.call_function("is_valid_utf8", text)


def lossy_text(value: str | Column) -> Column:
    """The bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", _c(value).cast("string"))


def blank(text: str | Column) -> Column:
    """True for text that is empty or only white space; null for null."""
    return _c(text).rlike(r"^\s*$")


def one_value(text: str | Column) -> Column:
    """True when the text is exactly one JSON value; strings in single quotes pass too.

    ``[text,0]`` has two elements only if ``text`` is one value, or if it closes the array
    itself. The latter is an error inside the object of ``[{"v":text},0]``.
    """
    t = _c(text)
    listed = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]"))) == 2
    member = F.json_array_length(F.concat(F.lit('[{"v":'), t, F.lit("},0]"))) == 2
    return F.coalesce(listed & member, F.lit(False))


def is_json(text: str | Column) -> Column:
    """True when the text is exactly one JSON value, white space around it allowed.

    Objects may repeat a member name. ``try_parse_json`` refuses those, so that what it
    refuses is read once more with the strict options. Null text gives false.
    """
    t = _c(text)
    listed = F.from_json(F.concat(F.lit("["), t, F.lit(",0]")), "array<string>", STRICT_JSON)
    strict = F.call_function("try_parse_json", t).isNotNull() | (F.size(listed) == 2)
    return F.coalesce(one_value(t) & strict, F.lit(False))


def first_char(text: str | Column) -> Column:
    """First character after leading white space."""
    return F.substring(F.regexp_replace(_c(text), r"^\s+", ""), 1, 1)


def json_kind(text: str | Column) -> Column:
    """object, array or scalar for text already known to be one JSON value."""
    c = first_char(text)
    return F.when(c == "{", "object").when(c == "[", "array").otherwise("scalar")


def is_error_body(text: str | Column) -> Column:
    """A JSON object with a top-level ``httpStatusCode`` or ``statusCode`` member."""
    keys = F.json_object_keys(_c(text))
    return F.coalesce(
        F.array_contains(keys, "httpStatusCode") | F.array_contains(keys, "statusCode"),
        F.lit(False))


def payload_class(value: str | Column) -> Column:
    """Class of a binary payload: null, empty, not_utf8, not_json, error, object, array, scalar."""
    v = _c(value)
    raw = v.cast("string")
    valid = _is_valid_utf8(raw)
    return (F.when(v.isNull(), "null")
            .when((F.length(v) == 0) | (valid & blank(raw)), "empty")
            .when(~valid, "not_utf8")
            .when(~is_json(raw), "not_json")
            .when((json_kind(raw) == "object") & is_error_body(raw), "error")
            .otherwise(json_kind(raw)))


def fetch_class(status_code: Column, body: Column, error: Column,
                valid_json: Column | None = None) -> Column:
    """What came back for one fetch attempt, first match wins.

    transport, empty, json_ok (JSON with status 2xx), json_error (JSON, other status),
    markup (starts with '<'), broken_json (starts with '{' or '['), other.
    ``valid_json`` may pass an already computed ``is_json(body)`` column.
    """
    first = first_char(body)
    ok_status = (status_code >= 200) & (status_code <= 299)
    valid = is_json(body) if valid_json is None else valid_json
    return (F.when(error.isNotNull() | status_code.isNull(), "transport")
            .when(body.isNull() | blank(body), "empty")
            .when(valid & ok_status, "json_ok")
            .when(valid, "json_error")
            .when(first == "<", "markup")
            .when(first.isin("{", "["), "broken_json")
            .otherwise("other"))


def url_host(url: str | Column) -> Column:
    """Lower-cased host of a URL: after '://' up to the next '/', '?', ':' or the end."""
    u = _c(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?:]*)", 1)))
