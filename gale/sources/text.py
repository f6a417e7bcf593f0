"""Delimited text files and SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from gale.functions.parsing import parse_strict_int


def split_fields(lines: DataFrame, sep: str = "|", column: str = "line") -> DataFrame:
    """Lines split on every ``sep`` (no quoting), fields as an array in ``_f``."""
    import re
    return lines.withColumn("_f", F.split(F.col(column), re.escape(sep), -1))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """Headerless delimited text as typed rows, plus the lines that do not fit ``schema``.

    A line fits when it has at least as many fields as the schema and every
    integer field is ``-?digits`` within range; extra fields are ignored and
    text fields pass unchanged.  Returns (rows, rejected lines).
    """
    lines = split_fields(spark.read.text(path).withColumnRenamed("value", "line"), sep)
    typed, ok = [], F.size("_f") >= len(schema.fields)
    for i, field in enumerate(schema.fields):
        raw = F.col("_f")[i]
        if isinstance(field.dataType, IntegerType):
            value = parse_strict_int(raw)
            ok = ok & value.isNotNull()
        elif isinstance(field.dataType, LongType):
            value = F.when(raw.rlike(r"^-?[0-9]+\z"), raw.try_cast("long"))
            ok = ok & value.isNotNull()
        else:
            value = raw.cast(field.dataType)
        typed.append(value.alias(field.name))
    marked = lines.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return marked.where("_ok").select(*typed), marked.where(~F.col("_ok")).select("line")


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each table under its keyword name as a temporary view and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
