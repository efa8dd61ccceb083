"""Positions of alerts run on over all sorted ranges."""

from spendlens.operators import anomaly

SCHEMA = "customer_id string, category string, severity string, overage_pct double"


def test_positions_run_on_over_ranges(spark):
    rows = [(f"c{i % 90:02d}", f"k{i // 90}", ["low", "high", "medium"][i * 7 % 3], float(i * 31 % 40)) for i in range(900)]
    order = sorted(rows, key=lambda r: (["high", "medium", "low"].index(r[2]), -r[3], r[0], r[1]))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = anomaly.alerts_sorted(spark.createDataFrame(rows, SCHEMA).repartition(5))
        assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(order, 1)]
    finally:
        spark.conf.set(setting, before)


def test_no_alerts_give_no_positions(spark):
    assert anomaly.alerts_sorted(spark.createDataFrame([], SCHEMA)).collect() == []
