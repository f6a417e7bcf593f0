"""Typed parsing of exported text: nothing may follow a value."""

from gale.functions import parsing
from gale.functions.text import split_words, tokenize
from gale.plans.models import text_classifier_pipeline
from gale.plans.telemetry import unparsed_readings
from gale.plans.users import malformed_user_lines, parse_user_lines


def _one(spark, function, text):
    return spark.createDataFrame([(text,)], "t string").select(function("t")).first()[0]


def test_line_breaks_after_values_do_not_parse(spark):
    good = {parsing.parse_decimal: " 12.5 ", parsing.parse_reading_time: "2025-01-02 03:04:05", parsing.parse_strict_int: "7",
            parsing.parse_date: "2025-01-02", parsing.parse_utc_timestamp: "2025-01-02T03:04:05Z", parsing.parse_truncated_int: "12.9"}
    for function, text in good.items():
        assert _one(spark, function, text) is not None
        assert _one(spark, function, text.strip() + "\n") is None


def test_only_separators_end_a_text(spark):
    assert _one(spark, split_words, "a \n") == ["a", "\n"]
    assert _one(spark, tokenize, "A \u2028") == ["a", "\u2028"]
    assert _one(spark, tokenize, "a b  \n ") == ["a", "b"]
    stage = text_classifier_pipeline().getStages()[0]
    rows = spark.createDataFrame([("A \u2028",), ("a b  ",), (" ",), (None,)], "text string")
    assert [r.tokens for r in stage.transform(rows).collect()] == [["a", "\u2028"], ["a", "b"], [], [""]]


def test_rows_set_aside(spark):
    # Made-up readings: raw text stays as it came.
    rows = [(1, "2025-01-01 00:00:00", "1", "2", "3"), (1, None, " NA", "2", ""), (2, "2025/01/01 00:00", "1\n", "2", "3")]
    raw = spark.createDataFrame(rows, "turbine_id long, reading_time string, wind_speed string, power string, rotor_speed string")
    assert [tuple(r) for r in unparsed_readings(raw).collect()] == [
        (*rows[1], ["reading_time", "wind_speed", "rotor_speed"]), (*rows[2], ["wind_speed"])]
    lines = spark.createDataFrame([(x,) for x in ("1|2|M|a|0", "1|2\n|M|a|0", "", "1|2|M|a", "1|2|M|a|0|x", " 1|2|M|a|0")], "line string")
    assert parse_user_lines(lines).count() == 2
    assert {r.line for r in malformed_user_lines(lines).collect()} == {"1|2\n|M|a|0", "", "1|2|M|a", " 1|2|M|a|0"}
