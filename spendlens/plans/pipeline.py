"""End-to-end jobs: the batch build over the ledger and the per-upload analysis.

Both write every result as a table under a fresh run folder in the session's
shared checkpoint folder and read written tables back for later steps, so
each step's lineage starts at stored data (nothing is recomputed, and a lost
executor only costs the step it was running).  They return one row per table
written: name, path and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import aggregates as agg
from spendlens.operators import anomaly as an
from spendlens.operators import coldstart as cs
from spendlens.operators import forecast as fc
from spendlens.operators import health as hl
from spendlens.operators import peers as pr
from spendlens.operators import seasonal as ss
from spendlens.operators import similarity as sim
from spendlens.plans.common import AS_OF, TARGET_DAYS, WINDOW_DAYS, clean, config, days, stored
from spendlens.plans.insight_jobs import forest_scores, full_alerts
from spendlens.runtime import cut_lineage, run_dir
from spendlens.sources import tables
from spendlens.sources.uploads import header_mapping, ingest_uploads, load_report, upload_rejects

VIEW_BUCKETS = 64


class _Writer:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.written: list[tuple[str, str, str]] = []

    def table(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        self.written.append((name, path, "parquet"))
        return self.spark.read.parquet(path)

    def json(self, name: str, df: DataFrame) -> None:
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").json(path)
        self.written.append((name, path, "json"))

    def text(self, name: str, df: DataFrame) -> None:
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").text(path)
        self.written.append((name, path, "text"))

    def summary(self) -> DataFrame:
        rows = []
        for name, path, fmt in self.written:
            reader = self.spark.read.format(fmt)
            rows.append((name, path, fmt, reader.load(path).count()))
        return self.spark.createDataFrame(rows, "table string, path string, format string, n_rows bigint")


def customer_view(
    baseline: DataFrame, forecasts: DataFrame, caps: DataFrame, alerts: DataFrame, health: DataFrame
) -> DataFrame:
    """One row per customer nesting everything shown for that customer, with a lookup bucket."""

    def nest(df: DataFrame, name: str) -> DataFrame:
        cols = [c for c in df.columns if c != "customer_id"]
        return df.groupBy("customer_id").agg(F.collect_list(F.struct(*cols)).alias(name))

    h = health.select("customer_id", F.struct(*[c for c in health.columns if c != "customer_id"]).alias("health"))
    v = (
        nest(baseline, "summary")
        .join(nest(forecasts, "forecasts"), "customer_id", "left")
        .join(nest(caps, "caps"), "customer_id", "left")
        .join(nest(alerts, "alerts"), "customer_id", "left")
        .join(h, "customer_id", "left")
    )
    return v.withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(VIEW_BUCKETS)).cast("int"))


def lookup_customer(spark: SparkSession, view_path: str, customer_id: str) -> DataFrame:
    """Point read of one customer's view: the bucket filter prunes all other partitions."""
    b = spark.range(1).select(F.pmod(F.xxhash64(F.lit(customer_id)), F.lit(VIEW_BUCKETS)).cast("int")).first()[0]
    return spark.read.parquet(view_path).where((F.col("bucket") == b) & (F.col("customer_id") == customer_id))


def build(spark: SparkSession, txns: DataFrame, cfg: DataFrame, out_root: str) -> _Writer:
    """Clean -> forecasts -> features/caps -> alerts -> health -> peers -> per-customer view."""
    w = _Writer(spark, out_root)
    clean_rows = w.table("clean_ledger", txns.withColumn("year", F.year("txn_date")), ["year"]).drop("year")
    txns = w.table("ledger_days", agg.pair_day(clean_rows))
    cfg = F.broadcast(cfg)
    baseline = w.table("baseline_summary", agg.baseline_summary(txns))
    seasonal = w.table("seasonal_forecasts", ss.seasonal_serve(txns, cfg))
    forecasts = w.table("forecasts", fc.serve_forecast(txns, cfg, seasonal))
    feats = w.table("cf_features", sim.cf_features(txns, cfg))
    customers = sim.customers_of(txns)
    mm = sim.feature_minmax(feats, customers)
    w.table("reference_feature_matrix", sim.cf_normalized(feats, customers, mm))
    vecs = sim.customer_vectors(feats, customers, sim.cell_index(mm))
    neighbors = w.table("cf_neighbors", sim.blocked_top_k(vecs, vecs))
    caps = w.table("budget_caps", sim.budget_caps(txns, cfg, neighbors, feats))
    forest = w.table("isolation_scores", forest_scores(txns))
    alerts = w.table("alerts", full_alerts(txns, caps, forest).select(*an.ALERT_COLUMNS))
    forest_used = not forest.where("threshold is not null").isEmpty()
    w.text("alert_document", an.alert_document(alerts, AS_OF, WINDOW_DAYS, TARGET_DAYS, forest_used))
    own30 = fc.own_forecast_30d(txns, cfg)
    raw = w.table("reference_health_raw", hl.health_raw(txns, own30, AS_OF))
    health = w.table("health_scores", hl.health_scores(raw))
    pct = pr.category_percentile(agg.category_totals(txns))
    peers = w.table("peer_benchmarks", pr.peer_benchmarks(caps, pct))
    w.json("peer_records", pr.peer_nested(peers))
    w.table("customer_view", customer_view(baseline, forecasts, caps, alerts, health), ["bucket"])
    return w


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch build from the ledger; returns the tables written with their row counts."""
    return build(spark, clean(spark, data_dir), config(spark, data_dir), run_dir(spark, "analysis")).summary()


def analyze_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: ingest, forecasts, caps, alerts, health and peers against the ledger population."""
    w = _Writer(spark, run_dir(spark, "uploads"))
    lines = tables.read_upload_lines(spark, data_dir)
    mapping = w.table("header_mapping", header_mapping(lines))
    rows = w.table("upload_rows", ingest_uploads(lines, mapping), ["upload_id"])
    w.table("upload_rejects", upload_rejects(lines, mapping))
    w.table("load_report", load_report(lines, mapping))
    cfg = F.broadcast(config(spark, data_dir))
    cs.Reference.of(days(spark, data_dir), cfg, AS_OF).write(f"{w.root}/reference")
    reference = cs.Reference.read(spark, f"{w.root}/reference")
    w.table("forecasts", cs.upload_forecasts(rows, cfg))
    caps = w.table("budget_caps", cs.budget_caps_coldstart(reference, rows, cfg))
    w.table("alerts", cs.upload_alerts(rows, caps))
    w.table("health_scores", cs.health_scores_coldstart(reference, rows, cfg))
    pct = cs.category_percentile_coldstart(reference, rows)
    w.table("peer_benchmarks", pr.peer_benchmarks(caps, pct, ["upload_id", "customer_id"]))
    return w.summary()


@stored
def customer_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer nested view (summary, forecasts, caps, alerts, health) with its lookup bucket."""
    txns = days(spark, data_dir)
    cfg = config(spark, data_dir)
    caps = cut_lineage(sim.budget_caps(txns, cfg))
    own30 = fc.own_forecast_30d(txns, cfg)
    return customer_view(
        agg.baseline_summary(txns),
        fc.serve_forecast(txns, cfg, ss.seasonal_serve(txns, cfg)),
        caps,
        full_alerts(txns, caps, forest_scores(txns)).select(*an.ALERT_COLUMNS),
        hl.health_scores(hl.health_raw(txns, own30, AS_OF)),
    )
