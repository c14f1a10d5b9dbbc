"""How numbers print in the jobs' tab-separated output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed4(value: Column) -> Column:
    """A double with exactly four decimals, rounded half up from its exact
    binary value (0.03125 gives 0.0313); -Infinity prints as '-Infinity'."""
    size = F.abs(value)
    steps = F.floor(size * 10_000)
    # The two halves of the number have so few digits that each product below
    # is exact, and so is the comparison with the middle between two results.
    high = size * 134_217_729.0 - (size * 134_217_729.0 - size)
    above = high * 20_000 - (2 * steps + 1) + (size - high) * 20_000 >= 0
    rounded = steps + above.cast("long")
    exact = F.format_string("%s%d.%04d", F.when(value < 0, "-").otherwise(""),
                            F.floor(rounded / 10_000), rounded % 10_000)
    return F.when(size < 1e11, exact).otherwise(F.format_string("%.4f", value))


def shortest_double(value: Column) -> Column:
    """A double as the shortest decimal that reads back as the same value,
    with at least one digit after the point and the form d.dddE-n below
    0.001 (Java's ``Double.toString``, which Spark's string cast uses)."""
    return value.cast("double").cast("string")


def plain_int(value: Column) -> Column:
    """An integer count as plain decimal digits."""
    return value.cast("bigint").cast("string")
