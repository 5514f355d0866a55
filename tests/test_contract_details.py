"""Small hand-written cases of rules that are easy to get nearly right."""

import pytest
from cinelake.functions.columns import lower_each, strict_int


def test_integer_must_end_with_its_digits(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-7",), ("1 2",)], "f string")
    assert [r[0] for r in df.select(strict_int("f")).collect()] == [12, None, None, -7, None]


def test_every_character_is_lowered_by_itself(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("Ab É",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(lower_each("t")).collect()] == ["οδοσ", "ab é", "", None]
    # Texts are lowered whole, as taking each apart costs several times as much.
    assert "lambda" not in df.select(lower_each("t"))._jdf.queryExecution().analyzed().toString()
