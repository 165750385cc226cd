"""Digit checks on values with trailing characters."""

from decanter.functions import looks_decimal, looks_integer


def test_trailing_line_break_is_no_digit(spark):
    rows = [("12",), ("12\n",), ("1.5",), ("1.5\n",), (None,)]
    found = spark.createDataFrame(rows, "v string").select(looks_integer("v").alias("i"), looks_decimal("v").alias("d")).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False), (False, True), (False, False), (False, False)]
