"""The identity-code check: every failure reason, in the order they are tested."""

import pytest
from pyspark.sql import types as T

from helpmatch.functions.identity import id_failure_reason

# Identity codes below are made up for the test, each with the first reason it fails.
CASES = [
    ("111111-111C", None),
    ("111111A111C", None),
    ("999999-999F", None),
    ("111111-111D", "checksum"),
    ("111111-111c", "checksum"),
    ("111111G111C", "separator"),
    ("111111-111", "length"),
    ("111111-111C ", "length"),
    ("ABCDEF-111C", "digits"),
    ("-11111-111C", "digits"),
    ("11111O-111C", "digits"),
    (None, "missing"),
]


@pytest.mark.parametrize("code,reason", CASES)
def test_reason(spark, code, reason):
    df = spark.createDataFrame([(code,)], T.StructType([T.StructField("id", T.StringType())]))
    assert df.select(id_failure_reason(df["id"])).first()[0] == reason
