"""JSON person records: strict typed decoding and canonical re-encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.json import encode_json, json_bigint, json_int, json_string, parse_document
from gale.sources.tables import read_table


PROFILE_JSON_DECODE_SQL = r"""
WITH docs AS (SELECT record_id, CASE WHEN json_valid(trim(doc, ' \t\r\n')) THEN trim(doc, ' \t\r\n')::JSON END AS j
              FROM profile_json)
SELECT record_id,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.Age') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(j ->> '$.Age' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(j ->> '$.Age' AS INTEGER) END AS Age,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.no') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j ->> '$.no' AS BIGINT) END AS no
FROM docs"""


def decode_profiles(docs: DataFrame, column: str = "doc") -> DataFrame:
    """``name`` (JSON string), ``Age`` (JSON integer in int range) and ``no`` (in bigint range).

    Keys match exactly; a value of another JSON type gives null for that
    column only, and a malformed or non-object document gives three nulls.
    """
    v = parse_document(column)
    return docs.select(*[c for c in docs.columns if c != column],
                       json_string(v, "name").alias("name"), json_int(v, "Age").alias("Age"),
                       json_bigint(v, "no").alias("no"))


def profile_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed name, Age and no of every profile document."""
    return decode_profiles(read_table(spark, data_dir, "profile_json").select("record_id", "doc"))


def profile_json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile rewritten as ``{"name", "Age", "no"}`` in that order with explicit nulls."""
    decoded = profile_json_decode(spark, data_dir)
    return decoded.select("record_id", encode_json("name", "Age", "no").alias("json"))
