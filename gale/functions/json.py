"""JSON encoding and strictly typed JSON decoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "end of the document"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json(*columns) -> Column:
    """A JSON object of the given columns, in order, writing nulls as JSON null."""
    return F.to_json(F.struct(*[_col(c) for c in columns]), {"ignoreNullFields": "false"})


def parse_document(c) -> Column:
    """The JSON document in ``c`` as a variant; surrounding white space is allowed.

    Malformed text, text after the document and null give null.  The parser
    stops at the end of a document, so each is read as the first element of an
    array that must go on with an end mark.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), _col(c), F.lit(f',"{_END}"]')))
    ended = F.try_variant_get(marked, "$[1]", "string") == _END
    return F.when(ended, F.variant_get(marked, "$[0]", "variant"))


def _type_of(doc: Column, key: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{key}", "variant"))


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def json_string(doc: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON string, else null. Keys match exactly."""
    return F.when(is_object(doc) & (_type_of(doc, key) == "STRING"),
                  F.variant_get(doc, f"$.{key}", "string"))


def json_bigint(doc: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON integer within the bigint range, else null."""
    return F.when(is_object(doc) & (_type_of(doc, key) == "BIGINT"),
                  F.try_variant_get(doc, f"$.{key}", "bigint"))


def json_int(doc: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON integer within the int range, else null."""
    v = json_bigint(doc, key)
    return F.when(v.between(INT_MIN, INT_MAX), v.cast("int"))


def decode_json(c, schema) -> Column:
    """JSON text parsed into a struct of ``schema`` (a DDL string or StructType); bad text gives null fields."""
    return F.from_json(_col(c), schema, {"mode": "PERMISSIVE"})
