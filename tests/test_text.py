"""Numbers as cell text: doubles spelled out without an exponent, reading back to the same value."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions.text import value_text


def _doubles():
    rng = random.Random(3)
    vals = [0.0, -0.0, 45.0, 12.35, 0.1 + 0.2, 1e7, 12345678.5, 1e-3, 9.99e-4, 1e-5, 1.2345e-7,
            -2.5e21, 1.5e300, 5e-324, 1.7976931348623157e308, 123456789012345678.0, -1e-20]
    for _ in range(300):
        vals.append(rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30))
    return vals


def test_doubles_are_spelled_out_and_read_back_exactly(spark):
    vals = _doubles()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)] + [(len(vals), None)],
                               "i int, x double")
    got = dict(df.select("i", value_text(F.col("x"), T.DoubleType()).alias("t")).collect())
    assert got[len(vals)] is None
    for i, v in enumerate(vals):
        text = got[i]
        assert "E" not in text and "e" not in text, text
        assert "." in text and not text.endswith("."), text
        assert float(text) == v and math.copysign(1, float(text)) == math.copysign(1, v), (v, text)
