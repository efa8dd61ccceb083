"""Column helpers: number formatting must match printf-style rounding of the binary value."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from spendlens.functions.columns import fixed, sentence_case


def test_fixed_matches_python_formatting(spark):
    rnd = random.Random(9)
    vals = [0.0, 0.05, 0.15, 0.25, 0.35, 0.45, 2.25, 2.35, 2.45, 39.15, 39.105, 768.5, 769.5, 553.85, 1.05, 21.119]
    vals += [round(rnd.uniform(0, 1000), 3) for _ in range(400)] + [round(rnd.uniform(0, 50), 2) for _ in range(200)]
    vals += [round(rnd.uniform(0, 500), 1) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = df.select("v", fixed(F.col("v"), 1).alias("one"), fixed(F.col("v"), 0).alias("zero")).collect()
    for r in rows:
        assert r.one == f"{r.v:.1f}", r.v
        assert r.zero == f"{r.v:.0f}", r.v


def test_sentence_case(spark):
    df = spark.createDataFrame([("on pace to exceed Groceries cap",)], "t string")
    assert df.select(sentence_case(F.col("t"))).first()[0] == "On pace to exceed groceries cap"
