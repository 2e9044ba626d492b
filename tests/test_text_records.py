"""Edge cases of splitting, cleaning and validating delimited lines."""

import pytest
from pyspark.sql import functions as F

from callweave.functions import text
from callweave.sources import records as rec
from callweave.sources.tables import CALL_LINES


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first().r


def lines(spark, values, **extra):
    rows = [("f", i + 1, v, *extra.values()) for i, v in enumerate(values)]
    schema = "file_name string, line_no bigint, line string" + "".join(
        f", {k} string" for k in extra)
    return spark.createDataFrame(rows, schema)


def test_split_keeps_trailing_empty_fields_and_ignores_quotes(spark):
    assert one(spark, "a,b,,", lambda c: text.split_fields(c, ",")) == ["a", "b", "", ""]
    assert one(spark, '"a,b",c', lambda c: text.split_fields(c, ",")) == ['"a', 'b"', "c"]
    assert one(spark, "", lambda c: text.split_fields(c, "|")) == [""]
    assert one(spark, "a|b", lambda c: text.split_fields(c, "|")) == ["a", "b"]


def test_only_one_carriage_return_is_removed(spark):
    assert one(spark, "a|b\r", text.strip_cr) == "a|b"
    assert one(spark, "a|b\r\r", text.strip_cr) == "a|b\r"
    assert one(spark, "a\r|b", text.strip_cr) == "a\r|b"


def test_comma_rewrite_and_parentheses(spark):
    assert one(spark, "a||c", lambda c: text.join_fields(text.split_fields(c, "|"))) == "a,,c"
    assert one(spark, "(a,(b))", text.strip_parentheses) == "a,b"
    assert one(spark, "(L001,L002)", text.numeric_edge_line) == "001\t002"
    assert one(spark, "(L001,Lake)", text.numeric_edge_line) == "001\take"
    assert one(spark, "(l001,L002)\r", text.numeric_edge_line) == "l001\t002\r"


def test_first_fields(spark):
    eleven = ",".join(str(i) for i in range(11))
    assert one(spark, eleven, lambda c: text.first_fields(c, 10)) == ",".join(str(i) for i in range(10))
    assert one(spark, "a,b", lambda c: text.first_fields(c, 10)) == "a,b"
    assert one(spark, "abc", lambda c: text.first_fields(c, 10)) == "abc"


def test_field_presence_and_token_exclusion(spark):
    df = lines(spark, ["a|b|", "a|b"])
    assert [r.line for r in rec.lines_with_field(df, 2).collect()] == ["a|b|"]
    df = lines(spark, ["N|a", "a|xN", "N"])
    assert sorted(r.line for r in rec.lines_without_token(df, "N").collect()) == ["N", "N|a"]


def test_short_call_lines_fail_or_drop(spark):
    df = lines(spark, ["a|b|c|d", "a|b|c"], month="0604")
    with pytest.raises(Exception, match="malformed call line: a\\|b\\|c"):
        rec.parse_call_lines(df).collect()
    assert rec.parse_call_lines(df, on_malformed="drop").count() == 1
    assert [r.line for r in rec.rejected_call_lines(df).collect()] == ["a|b|c"]


def test_call_fields_are_exact_text(spark):
    df = lines(spark, [" L1 |L2||x|extra\r"], month="0604")
    r = rec.parse_call_lines(df).first()
    assert (r.caller, r.callee, r.call_date, r.call_time, r.n_fields) == (" L1 ", "L2", "", "x", 5)


def test_district_list_drops_every_line_with_id(spark):
    df = spark.createDataFrame([(1, "ID,Name"), (2, "1,Metro"), (3, "2,Metro"),
                                (4, "3,MIDLAND"), (5, "4,Kidumbo"), (6, "5,Lake \r"),
                                (7, "7")], "line_no bigint, line string")
    got = sorted(r.district for r in rec.district_list(df).collect())
    assert got == ["Kidumbo", "Lake ", "Metro"]


def test_plain_decimal_round_trips(spark):
    for value in [0.15, 1.7281688351939068, 12345.5, 2.0]:
        printed = one(spark, str(value), lambda c: text.plain_decimal(c.cast("double")))
        assert "e" not in printed.lower() and "." in printed and not printed.endswith(".")
        assert float(printed) == pytest.approx(value, rel=1e-12)


def test_dates(spark):
    assert str(one(spark, "060229", text.yymmdd_date)) == "None"
    assert str(one(spark, "000000", text.yymmdd_date)) == "None"
    assert str(one(spark, "060228", text.yymmdd_date)) == "2006-02-28"
    assert one(spark, "0601", text.previous_month) == "0512"


def test_dates_are_cast_not_parsed_by_pattern(spark, capsys):
    # Made-up dates: a leap day, one of no leap year, no day at all, and other texts.
    days = ["040229", "060229", "000000", "061231", "6123", "06123a", ""]
    found = spark.createDataFrame([(d,) for d in days], "d string").select(text.yymmdd_date("d").alias("day"))
    assert [str(r.day) for r in found.collect()] == ["2004-02-29", "None", "None", "2006-12-31"] + ["None"] * 3
    found.explain()
    assert "gettimestamp" not in capsys.readouterr().out


def test_only_short_lines_are_split(spark):
    # Made-up lines with one to five fields; a carriage return is no field.
    lines = ["", "a|b|060101", "a|b|060101\r", "a|b|060101|", "a|b|060101|10:00:00|5"]
    rows = spark.createDataFrame([("f", n, line, "0601", None) for n, line in enumerate(lines)], CALL_LINES)
    found = rec.rejected_call_lines(rows)
    assert sorted((r.line_no, r.line, r.n_fields) for r in found.collect()) == [
        (0, "", 1), (1, "a|b|060101", 3), (2, "a|b|060101\r", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("split(" in step for step in plan.splitlines() if "Filter" in step)
