"""Validation and formatting for numeric columns, where producers may send null, infinity or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    transform,
    when,
)


def is_finite(amount: Column | str) -> Column:
    """Return whether an amount is neither infinite nor NaN, or null if the amount is null."""
    return F.abs(amount) < math.inf


def finite_or_null(amount: Column | str) -> Column:
    """Replace infinite and NaN amounts with null."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(is_finite(amount), amount)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def length_or_zero(array_col: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return coalesce(array_size(array_col), lit(0))


def format_plain_decimal(number: Column) -> Column:
    """Format a finite double as its shortest decimal string, with no exponent or trailing zeros."""
    text = (number + 0.0).cast("string")
    is_plain = ~text.contains("E") & (length(text) <= 16)
    expanded = transform(
        array(_format_shortest_scientific(F.abs(number))), _expand_scientific
    )[0]
    sign = when(number < 0, "-").otherwise("")
    return when(is_plain, regexp_replace(text, r"\.0$", "")).when(
        number.isNotNull(), concat(sign, expanded)
    )


def _format_shortest_scientific(number: Column) -> Column:
    # Before Java 19, casting a double to a string can produce more digits than a round trip needs.
    candidates = array(
        *(format_string(f"%.{precision}e", number) for precision in (0, 14, 15, 16))
    )
    return get(F.filter(candidates, lambda text: text.try_cast("double") == number), 0)


def _expand_scientific(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    point_pos = substring_index(scientific, "e", -1).try_cast("int") + 1
    zero = lit("0")
    return (
        when(point_pos <= 0, concat(lit("0."), repeat(zero, -point_pos), digits))
        .when(point_pos >= length(digits), rpad(digits, point_pos, zero))
        .otherwise(overlay(digits, lit("."), point_pos + 1, 0))
    )
