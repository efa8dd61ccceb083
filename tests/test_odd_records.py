"""Records that once stopped a job or slipped through."""

import json

from spendlens.plans import similarity_jobs
from spendlens.sources import uploads


def test_odd_csv_records(spark):
    # made-up lines: short record, stray quote, very many quotes, tab-padded id
    lines = ["User,Category,Amount,Date", "a", 'a,Fuel 5" can,3,2024-01-02', "a," + '"' * 10_000 + ",3,2024-01-02", '\tb\t,"x, ""y""",3,2024-01-02']
    table = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "upload_id long, line_no int, line string")
    rows = {r.line_no: r for r in uploads.classify_records(table, uploads.header_mapping(table)).collect()}
    assert rows[1].reason == "malformed"
    assert (rows[2].reason, rows[2].category) == (None, 'Fuel 5" can')
    assert rows[3].reason is None
    assert (rows[4].customer_id, rows[4].category, rows[4].reason) == ("b", 'x, "y"', None)


def test_wide_features_can_be_written(spark, data_root, tmp_path):
    wide = similarity_jobs.feature_matrix_wide(spark, f"{data_root}/sf0.01")
    wide.write.parquet(str(tmp_path / "wide"))
    assert spark.read.parquet(str(tmp_path / "wide")).columns == wide.columns
