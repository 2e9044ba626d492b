"""Column expressions for the delimited text that call-network files arrive in.

Every function here returns a built-in Spark ``Column`` so that the work stays
inside whole-stage code generation; none of them is a Python UDF.

Conventions shared by all readers:

* A landed line keeps its Windows line end as a trailing carriage return;
  exactly one is removed before splitting.
* Splitting is on a literal delimiter, keeps every empty field (trailing ones
  too) and gives quotes no meaning.  An empty line has one empty field.
* Field values are exact text: nothing is trimmed or re-cased.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    text = _col(line)
    return F.when(F.endswith(text, F.lit("\r")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(line: str | Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty and trailing empty fields."""
    return F.split(_col(line), re.escape(delimiter), -1)


def field(fields: str | Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, or null when it is absent."""
    return F.get(_col(fields), index)


def join_fields(fields: str | Column, delimiter: str = ",") -> Column:
    """Join fields with a delimiter, with no quoting or escaping."""
    return F.array_join(_col(fields), delimiter)


def any_field_after_first_contains(fields: str | Column, text: str) -> Column:
    """True when some field other than field 0 contains ``text``."""
    arr = _col(fields)
    rest = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
    return F.exists(rest, lambda x: F.contains(x, F.lit(text)))


def strip_parentheses(line: str | Column) -> Column:
    """Delete every '(' and ')'."""
    return F.translate(_col(line), "()", "")


def numeric_edge_line(line: str | Column) -> Column:
    """Tuple text '(L001,L002)' to the tab-separated numeric form '001\\t002'.

    Deletes every parenthesis and every upper-case 'L', and turns each comma
    into a tab.  Leading zeros, spaces and carriage returns are kept.
    """
    no_marks = F.translate(_col(line), "()L", "")
    return F.translate(no_marks, ",", "\t")


def first_fields(line: str | Column, n: int, delimiter: str = ",") -> Column:
    """Text before the ``n``-th delimiter; a line with fewer stays whole."""
    return F.substring_index(_col(line), delimiter, n)


def rtrim_whitespace(value: str | Column) -> Column:
    """Remove trailing white space, carriage returns included."""
    return F.regexp_replace(_col(value), "\\s+\\z", "")


def plain_decimal(value: str | Column) -> Column:
    """A double as plain decimal text: no exponent, at least one fraction digit.

    Fifteen fraction digits keep scores (at least 0.15) far inside a
    relative error of 1e-12; trailing zeros after the first fraction digit
    are dropped.
    """
    text = F.format_string("%.15f", _col(value).cast("double"))
    return F.regexp_replace(text, "(\\.[0-9]+?)0+\\z", "$1")


def tuple_text(*parts: str | Column) -> Column:
    """'(a,b,...)' text as the batch jobs write their outputs."""
    return F.concat(F.lit("("), F.concat_ws(",", *[_col(p) for p in parts]), F.lit(")"))


def yymmdd_date(text: str | Column) -> Column:
    """A 'YYMMDD' text as a date in 2000+YY, or null when it is not a real day.

    Read by a cast, which takes a tenth of the time of parsing by a pattern.
    """
    t = _col(text)
    valid_shape = t.rlike("^[0-9]{6}\\z")
    iso = F.concat(F.lit("20"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 3, 2), F.lit("-"),
                   F.substring(t, 5, 2))
    return F.when(valid_shape, iso.try_cast("date"))


def hhmmss_seconds(text: str | Column) -> Column:
    """Seconds after midnight of a valid 'HH:MM:SS' text, else null."""
    t = _col(text)
    ok = t.rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    secs = (F.substring(t, 1, 2).cast("int") * 3600
            + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))
    return F.when(ok, secs)


def previous_month(month: str | Column) -> Column:
    """The calendar month before a 'YYMM' month, as 'YYMM'."""
    m = F.to_date(F.concat(F.lit("20"), _col(month), F.lit("01")), "yyyyMMdd")
    return F.date_format(F.add_months(m, -1), "yyMM")
