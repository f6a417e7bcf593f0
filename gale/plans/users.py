"""Users from a pipe-separated text file: parsing, quarantine, counts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.parsing import parse_strict_int
from gale.operators.profiling import describe_columns
from gale.operators.relational import sort_rows
from gale.session import output_dir
from gale.sources.text import run_sql, split_fields
from gale.sources.tables import read_table

USER_COLUMNS = ("user_id", "age", "gender", "occupation", "zip")

PARSED_USERS_SQL = r"""
fields AS (SELECT line, string_split(line, '|') AS f FROM user_lines),
users AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS age,
         f[3] AS gender, f[4] AS occupation, f[5] AS zip
  FROM fields
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)"""

USER_LINES_PARSE_SQL = f"WITH {PARSED_USERS_SQL} SELECT * FROM users"


def _fields(lines: DataFrame) -> DataFrame:
    return split_fields(lines.select("line"), "|")


def _well_formed() -> F.Column:
    return ((F.size("_f") >= 5) & parse_strict_int(F.col("_f")[0]).isNotNull()
            & parse_strict_int(F.col("_f")[1]).isNotNull())


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Well-formed ``user_id|age|gender|occupation|zip`` lines as typed users."""
    f = _fields(lines).where(_well_formed())
    return f.select(parse_strict_int(F.col("_f")[0]).alias("user_id"),
                    parse_strict_int(F.col("_f")[1]).alias("age"),
                    F.col("_f")[2].alias("gender"), F.col("_f")[3].alias("occupation"),
                    F.col("_f")[4].alias("zip"))


def malformed_user_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than five fields or a non-integer id or age, unchanged."""
    return _fields(lines).where(~_well_formed()).select("line")


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_user_lines(read_table(spark, data_dir, "user_lines"))


def user_lines_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed users; malformed lines are written unchanged to ``<out_dir>/quarantine``."""
    lines = read_table(spark, data_dir, "user_lines")
    out = out_dir or output_dir(spark, "user_lines_parse")
    malformed_user_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return parse_user_lines(lines)


def user_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed user lines, unchanged, for repair and reloading."""
    return malformed_user_lines(read_table(spark, data_dir, "user_lines"))


OCCUPATION_COUNTS_SQL = f"WITH {PARSED_USERS_SQL} SELECT occupation, count(*) AS co FROM users GROUP BY occupation ORDER BY co"


def occupation_counts(spark: SparkSession, data_dir: str, view: str = "users") -> DataFrame:
    """Users per occupation, least common first, in SQL over a registered view."""
    query = f"SELECT occupation, count(*) AS co FROM {view} GROUP BY occupation ORDER BY co"
    return run_sql(spark, query, **{view: read_users(spark, data_dir)})


def users_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every user column, as text."""
    return describe_columns(read_users(spark, data_dir), USER_COLUMNS)


def youngest_users(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` youngest users by age (a top-k: no full sort of the table)."""
    return sort_rows(read_users(spark, data_dir), "age", n)
