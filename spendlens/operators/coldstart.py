"""Analysis of uploaded files against a reference population of ledger customers.

Each upload is analysed alone.  Its customers get a composite key
(upload id + customer id) so every pair-level operator keeps uploads apart
without any per-upload loop: all uploads run in the same Spark jobs.
Population-level statistics (feature min/max, health bounds, category
percentiles) come from the reference population, never from the uploads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import money_sum
from spendlens.operators import aggregates as agg
from spendlens.operators import anomaly as an
from spendlens.operators import forecast as fc
from spendlens.operators import health as hl
from spendlens.operators import iforest as ifo
from spendlens.operators import peers as pr
from spendlens.operators import seasonal as ss
from spendlens.operators import similarity as sim
from spendlens.runtime import cut_lineage

SEP = "\u001f"


@dataclass(frozen=True)
class Reference:
    """What later uploads are compared with: a population's tables, computed now or stored before."""

    features: DataFrame  # similarity features of present pairs
    health: DataFrame  # raw health dimensions
    totals: DataFrame  # category totals

    @classmethod
    def of(cls, txns: DataFrame, config: DataFrame, as_of: dt.date) -> Reference:
        """The population of a ledger; its features are stored at once, as health reads own forecasts from them."""
        population = cls(cut_lineage(sim.cf_features(txns, config), "cf_features"), txns, agg.category_totals(txns))
        configured = population.own.join(config.select("category"), "category", "left_semi")
        return replace(population, health=hl.health_raw(txns, configured, as_of))

    def write(self, folder: str) -> None:
        """Store the population in the new folder ``folder``."""
        for field in fields(self):
            getattr(self, field.name).write.mode("errorifexists").parquet(f"{folder}/{field.name}")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Reference:
        return cls(*(spark.read.parquet(f"{folder}/{field.name}") for field in fields(cls)))

    @property
    def customers(self) -> DataFrame:
        return self.features.select("customer_id").distinct()

    @property
    def categories(self) -> DataFrame:
        return self.features.select("category").distinct()

    @property
    def own(self) -> DataFrame:
        """Each pair's own 30-day forecast."""
        return self.features.where("feature = 'forecast'").select(*agg.PAIR, F.col("value").alias("own"))


def _key(*parts: str | Column) -> Column:
    return F.concat_ws(SEP, *[(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts])


def _before_key(name: str) -> Column:
    return F.substring_index(F.col(name), SEP, 1)


def _in_key(name: str) -> Column:
    """What follows the first separator; the text itself may hold further ones."""
    return F.substr(F.col(name), F.instr(F.col(name), SEP) + 1)


def keyed(rows: DataFrame) -> DataFrame:
    """Upload rows with customer_id replaced by the composite (upload, customer) key."""
    return rows.select("upload_id", _key("upload_id", "customer_id").alias("customer_id"), "category", "amount", "txn_date")


def split_key(df: DataFrame, col: str = "customer_id") -> DataFrame:
    """Replace the composite key column by upload_id and the original customer_id."""
    others = [c for c in df.columns if c not in (col, "upload_id")]
    return df.select(_before_key(col).cast("long").alias("upload_id"), _in_key(col).alias("customer_id"), *others)


def upload_features(k: DataFrame, config: DataFrame) -> DataFrame:
    """Long-form similarity features per composite customer; velocity as of each upload's latest date."""
    as_of = k.groupBy("upload_id").agg(F.max("txn_date").alias("as_of"))
    days = agg.pair_day(k).withColumn("upload_id", _before_key("customer_id").cast("long"))
    return sim.features_from_days(days.join(as_of, "upload_id").drop("upload_id"), config)


def coldstart_neighbors(reference: Reference, uploads: DataFrame, config: DataFrame, k: int = sim.TOP_K) -> DataFrame:
    """For each upload customer, the k most similar reference customers (no self-exclusion).

    Categories that the reference doesn't have make an upload customer less similar to
    everyone alike, so they share one vector component, which is 0 for the reference.
    """
    ku = keyed(uploads)
    cells = cut_lineage(sim.cell_index(sim.feature_minmax(reference.features, reference.customers)))
    pool = sim.customer_vectors(reference.features, reference.customers, cells)
    features = cut_lineage(upload_features(ku, config))
    foreign = features.join(cells.select("category").distinct(), "category", "left_anti")
    rest = foreign.groupBy("customer_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("rest"))
    ours = sim.customer_vectors(features, features.select("customer_id").distinct(), cells).join(rest, "customer_id", "left")
    with_rest = lambda vectors, value: vectors.select("customer_id", F.concat("vec", F.array(value)).alias("vec"))
    return sim.blocked_top_k(
        cut_lineage(with_rest(ours, F.coalesce("rest", F.lit(0.0)))), cut_lineage(with_rest(pool, F.lit(0.0))), k, exclude_self=False
    )


def neighbors_coldstart(reference: Reference, uploads: DataFrame, config: DataFrame) -> DataFrame:
    return split_key(coldstart_neighbors(reference, uploads, config)).select(
        "upload_id", "customer_id", "rank", "neighbor_id", "similarity"
    )


def budget_caps_coldstart(reference: Reference, uploads: DataFrame, config: DataFrame) -> DataFrame:
    """Caps per upload customer over the union of the upload's and the reference's categories."""
    ku = keyed(uploads)
    nb = cut_lineage(coldstart_neighbors(reference, uploads, config))
    customers = ku.select("upload_id", "customer_id").distinct()
    ups = ku.select("upload_id").distinct()
    cats = ku.select("upload_id", "category").unionByName(ups.crossJoin(reference.categories)).distinct()
    grid = customers.join(cats, "upload_id").drop("upload_id")
    own = fc.own_forecast_30d(ku.drop("upload_id"), config)
    vel = (
        upload_features(ku, config)
        .where(F.col("feature") == "velocity")
        .select(*agg.PAIR, F.col("value").alias("velocity"))
    )
    return split_key(sim.budget_caps_from(grid, own, vel, nb, reference.own, ["customer_id"]))


def health_scores_coldstart(reference: Reference, uploads: DataFrame, config: DataFrame) -> DataFrame:
    """Health per upload customer (as of the upload's latest date) scaled by the reference bounds."""
    ku = keyed(uploads)
    ku = ku.join(ku.groupBy("upload_id").agg(F.max("txn_date").alias("as_of")), "upload_id")
    own_u = fc.own_forecast_30d(ku.drop("upload_id", "as_of"), config)
    raw_u = hl.health_raw(ku, own_u, "as_of", scope="upload_id").drop("upload_id")
    return split_key(hl.health_scores(raw_u, reference.health)).select("upload_id", "customer_id", "score", "grade", "label")


def category_percentile_coldstart(reference: Reference, uploads: DataFrame) -> DataFrame:
    """Percentile of each upload customer's category total against the reference's category totals."""
    q = uploads.groupBy("upload_id", "customer_id", "category").agg(money_sum("amount").alias("total_spend"))
    return pr.percentile_against(q, reference.totals, ["upload_id", "customer_id"])


def upload_report(reference: Reference, uploads: DataFrame, config: DataFrame) -> DataFrame:
    """One row per upload customer: totals, forecast, health, and all category comparisons, largest difference first."""
    person = ["upload_id", "customer_id"]
    caps = cut_lineage(budget_caps_coldstart(reference, uploads, config))
    compared = pr.peer_benchmarks(caps, category_percentile_coldstart(reference, uploads), person)
    compared = compared.join(caps.select(*person, "category", "recommended_budget_cap"), [*person, "category"])
    shown = ("category", "own_forecast_30d", "peer_forecast_30d", "recommended_budget_cap", "vs_peers_pct", "category_percentile", "direction", "insight")
    place = F.struct(F.col("vs_peers_pct").isNull().alias("none"), (-F.abs("vs_peers_pct")).alias("size"), "category")
    nested = compared.groupBy(*person).agg(
        F.sum("own_forecast_30d").alias("forecast_30d"),
        F.transform(F.array_sort(F.collect_list(F.struct(place.alias("place"), F.struct(*shown).alias("shown")))), lambda x: x["shown"]).alias("categories"),
    )
    totals = uploads.groupBy(*person).agg(money_sum("amount").alias("total_spend"), F.count("*").alias("num_transactions"))
    scores = health_scores_coldstart(reference, uploads, config)
    report = totals.join(nested, person, "left").join(scores, person, "left")
    return report.select(*person, "total_spend", "num_transactions", "forecast_30d", "score", "grade", "categories")


# ---- uploads on their own ------------------------------------------------------------------

ALERT_DAYS = 30


def upload_alerts(uploads: DataFrame, caps: DataFrame, target_days: int = ALERT_DAYS) -> DataFrame:
    """Overspending in each upload's last days: up to 30, up to its latest date.

    Earlier rows are history; an upload without any has no alerts.  ``caps`` has
    (upload_id, customer_id, category, recommended_budget_cap).  Each upload has an
    isolation forest of its own, over its pairs with history.
    """
    ku = keyed(uploads)
    spans = ku.groupBy("upload_id").agg(F.max("txn_date").alias("as_of"), F.min("txn_date").alias("first"))
    spans = spans.withColumn("window_days", F.least(F.lit(ALERT_DAYS), F.datediff("as_of", "first") + 1))
    spans = spans.withColumn("start", F.date_sub("as_of", F.col("window_days") - 1)).where("first < start")
    rows = cut_lineage(ku.join(spans, "upload_id"), "upload_rows")
    history = rows.where("txn_date < start").select(*agg.PAIR, "txn_date", "amount")
    hist = agg.hist_stats(history)
    pace = rows.where("txn_date >= start").groupBy(*agg.PAIR, "window_days").agg(money_sum("amount").alias("window_spend"))
    pace = pace.select(*agg.PAIR, "window_spend", F.round(F.col("window_spend") * target_days / F.col("window_days"), 2).alias("projected_spend"))
    train = ifo.profiles(hist, agg.spend_trend(history))
    in_upload = lambda pairs: pairs.withColumn("upload_id", _before_key("customer_id"))
    forest = ifo.scores_within(in_upload(train), in_upload(ifo.current_profiles(pace, train)), "upload_id")
    caps = caps.select(_key("upload_id", "customer_id").alias("customer_id"), "category", "recommended_budget_cap")
    return split_key(an.pace_alerts(an.z_scores(pace, hist), caps, forest).select(*an.ALERT_COLUMNS))


SPANS = (30, 90, 365, 0)


def upload_forecasts(uploads: DataFrame, config: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Configured-model forecasts per upload customer, from the upload's last days alone.

    Each of ``spans`` is a number of days up to the upload's latest date, 0 for all.
    Shares, category averages and seasonal fits belong to one upload and span, so
    customers and categories are keyed by both while the forecasts are made.
    """
    rows = agg.pair_day(keyed(uploads)).withColumn("upload", _before_key("customer_id"))
    rows = rows.join(rows.groupBy("upload").agg(F.max("txn_date").alias("latest")), "upload")
    rows = rows.select("*", F.explode(F.array(*map(F.lit, spans))).alias("window_days"))
    rows = rows.where((F.col("window_days") == 0) | (F.datediff("latest", "txn_date") < F.col("window_days")))
    rows = rows.withColumn("scope", F.concat_ws(":", "upload", F.col("window_days").cast("string")))
    own = rows.select(_key("scope", _in_key("customer_id")).alias("customer_id"), _key("scope", "category").alias("category"), "txn_date", "amount", "n_txn")
    own = cut_lineage(own, "upload_days")
    settings = own.select(F.col("category").alias("scoped")).distinct().withColumn("category", _in_key("scoped"))
    settings = settings.join(config, "category").drop("category").withColumnRenamed("scoped", "category")
    found = fc.serve_forecast(own, settings, ss.seasonal_serve(own, settings))
    scope = F.split(_before_key("customer_id"), ":")
    others = [c for c in found.columns if c not in agg.PAIR]
    return found.select(
        scope[0].cast("long").alias("upload_id"), scope[1].cast("int").alias("window_days"),
        _in_key("customer_id").alias("customer_id"), _in_key("category").alias("category"), *others,
    )
