"""Q&A questions and their tags: typed ingest, filtered joins, tag counts, SQL.

Questions and tags arrive as all-text tables.  Typing uses null-tolerant
expressions, so a bad value never stops a load.  Tag ids are normalised
(trimmed, read as integers) before the join, and the join is left to the
planner: after the score filter the question side is small and adaptive
execution broadcasts it at run time; otherwise both sides shuffle on id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.parsing import parse_date, parse_truncated_int, parse_utc_timestamp
from gale.operators.relational import count_where, filter_range, frequent_values, join_tags
from gale.session import output_dir
from gale.sources.text import run_sql
from gale.sources.tables import read_table

QUESTION_COLUMNS = ("id", "creation_date", "closed_date", "deletion_date", "score",
                    "owner_user_id", "answer_count")

# DuckDB typing of the questions table, shared by the SQL constants below.
TYPED_QUESTIONS_SQL = r"""
typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(id), '^[+-]?[0-9]+') AS INTEGER) END AS id,
    CASE WHEN regexp_full_match(trim(creation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(replace(replace(trim(creation_date), 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') END AS creation_date,
    CASE WHEN regexp_full_match(trim(closed_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
         THEN try_strptime(replace(replace(trim(closed_date), 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') END AS closed_date,
    CASE WHEN regexp_full_match(trim(deletion_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(deletion_date), '%Y-%m-%d') AS DATE) END AS deletion_date,
    CASE WHEN regexp_full_match(trim(score), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(score), '^[+-]?[0-9]+') AS INTEGER) END AS score,
    CASE WHEN regexp_full_match(trim(owner_user_id), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(owner_user_id), '^[+-]?[0-9]+') AS INTEGER) END AS owner_user_id,
    CASE WHEN regexp_full_match(trim(answer_count), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(trim(answer_count), '^[+-]?[0-9]+') AS INTEGER) END AS answer_count
  FROM questions
)"""

QUESTIONS_INGEST_SQL = f"WITH {TYPED_QUESTIONS_SQL} SELECT * FROM typed"


def type_questions(raw: DataFrame) -> DataFrame:
    """Typed questions: ints truncate decimals, times read as UTC, bad values null."""
    return raw.select(
        parse_truncated_int("id").alias("id"),
        parse_utc_timestamp("creation_date").alias("creation_date"),
        parse_utc_timestamp("closed_date").alias("closed_date"),
        parse_date("deletion_date").alias("deletion_date"),
        parse_truncated_int("score").alias("score"),
        parse_truncated_int("owner_user_id").alias("owner_user_id"),
        parse_truncated_int("answer_count").alias("answer_count"))


def questions_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the raw questions and write them to ``<out_dir>/questions``; returns the written table."""
    out = out_dir or output_dir(spark, "questions_ingest")
    type_questions(read_table(spark, data_dir, "questions")).write.mode("overwrite").parquet(f"{out}/questions")
    return spark.read.parquet(f"{out}/questions")


def tag_question_id(c) -> F.Column:
    """A tag's question id: trimmed integer text as int (00123 gives 123), else null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


QUESTION_TAG_REPORT_SQL = f"""
WITH {TYPED_QUESTIONS_SQL},
tags AS (SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS id, tag
         FROM question_tags)
SELECT q.id, t.tag, q.owner_user_id, q.creation_date, q.score
FROM typed q JOIN tags t ON q.id = t.id
WHERE q.score > 400 AND q.score < 420"""


def question_tag_report(spark: SparkSession, data_dir: str, low: int = 400, high: int = 420) -> DataFrame:
    """Questions with ``low < score < high`` joined to every tag row of theirs."""
    q = filter_range(type_questions(read_table(spark, data_dir, "questions")), "score", low, high)
    tags = read_table(spark, data_dir, "question_tags").select("id", "tag")
    joined = join_tags(q, tags, "id", tag_question_id("id"))
    return joined.select("id", "tag", "owner_user_id", "creation_date", "score")


TAG_MONTHLY_ACTIVITY_SQL = f"""
WITH {TYPED_QUESTIONS_SQL},
tags AS (SELECT CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS INTEGER) END AS id,
                lower(trim(tag)) AS tag_key
         FROM question_tags WHERE tag IS NOT NULL)
SELECT tag_key, CAST(date_trunc('month', creation_date) AS DATE) AS month, count(DISTINCT id) AS questions,
       count(DISTINCT id) FILTER (WHERE answer_count > 0) AS answered,
       count(DISTINCT id) FILTER (WHERE closed_date IS NOT NULL) AS closed
FROM typed JOIN tags USING (id) WHERE creation_date IS NOT NULL GROUP BY tag_key, month"""


def tag_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag and month, how many questions were asked, and how many of them were answered or closed.

    Both tables are first reduced to different questions and tags, so repeats
    never multiply in the join and plain sums count each question once.
    """
    month = F.trunc(F.to_date("creation_date"), "month").alias("month")
    asked = (type_questions(read_table(spark, data_dir, "questions"))
             .where(F.col("id").isNotNull() & F.col("creation_date").isNotNull()).groupBy("id", month)
             .agg(F.coalesce(F.max(F.col("answer_count") > 0), F.lit(False)).cast("long").alias("answered"),
                  F.max(F.col("closed_date").isNotNull()).cast("long").alias("closed")))
    tags = (read_table(spark, data_dir, "question_tags").where(F.col("tag").isNotNull())
            .select(tag_question_id("id").alias("id"), F.lower(F.trim("tag")).alias("tag_key")).distinct())
    return asked.join(tags, "id").groupBy("tag_key", "month").agg(
        F.count("*").alias("questions"), F.sum("answered").alias("answered"), F.sum("closed").alias("closed"))


TAG_COUNT_EQUAL_SQL = "SELECT count(*) AS tag_count FROM question_tags WHERE tag = 'php'"


def tag_count_equal(spark: SparkSession, data_dir: str, tag: str = "php") -> DataFrame:
    """Number of tag rows whose tag equals ``tag`` exactly."""
    tags = read_table(spark, data_dir, "question_tags")
    return count_where(tags, F.col("tag") == F.lit(tag), name="tag_count")


FREQUENT_TAGS_SQL = r"""
SELECT tag, count(*) AS count FROM question_tags
WHERE regexp_full_match(trim(id), '[+-]?[0-9]+') AND TRY_CAST(trim(id) AS HUGEINT) > 100
GROUP BY tag HAVING count(*) > 10 ORDER BY count"""


def frequent_tags(spark: SparkSession, data_dir: str, id_above: int = 100, more_than: int = 10) -> DataFrame:
    """Tags used more than ``more_than`` times on questions with id above ``id_above``."""
    tags = read_table(spark, data_dir, "question_tags")
    t = F.trim(F.col("id"))
    qid = F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("decimal(38,0)"))
    return frequent_values(tags, "tag", where=qid > F.lit(id_above), more_than=more_than)


def sql_tag_preview(spark: SparkSession, data_dir: str, view: str = "so_tag", n: int = 20) -> DataFrame:
    """Register the tag table as a view and run a SQL preview of ``n`` rows against it."""
    tags = read_table(spark, data_dir, "question_tags")
    return run_sql(spark, f"SELECT id, tag FROM {view} LIMIT {int(n)}", **{view: tags})
