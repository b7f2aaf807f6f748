"""Arithmetic that behaves the same whether or not the session is in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    shiftright,
    try_divide,
    try_multiply,
    when,
)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is 0 or null.

    Multiplying first leaves only one inexact operation, so equal fractions give equal results.
    """
    return try_divide(try_multiply(part, lit(100.0)), total)


def zero_if_null(value: Column | str) -> Column:
    """Replace null, such as from an empty sum or an outer join, with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the value to the given inclusive range."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def bitset_word(number: Column | str) -> Column:
    """Return the index of the 64-bit bitset word that holds the integer."""
    return shiftright(number, 6)


def bitset_bit(number: Column) -> Column:
    """Return a 64-bit mask with only the integer's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )


def bitset_below(number: Column, word_index: Column) -> Column:
    """Return the 64-bit word at ``word_index`` in the bitset of all integers below ``number``."""
    full_mask = lit(-1).cast("bigint")
    boundary_index = bitset_word(number)
    partial_mask = bitwise_not(
        call_function("shiftleft", full_mask, number.bitwiseAND(63).cast("int"))
    )
    return (
        when(word_index < boundary_index, full_mask)
        .when(word_index == boundary_index, partial_mask)
        .otherwise(0)
    )
