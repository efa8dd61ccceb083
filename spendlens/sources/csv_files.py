"""CSV files by path: the wide export layout, and reading any CSV ledger back.

The header mapping is decided from the file's column names alone (metadata,
no job), with the same ordered alias lists as uploads; the rows are then read
as strings and validated like uploaded records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.columns import stripped
from spendlens.sources import uploads as up
from spendlens.sources.ledger import classified, count_reasons

# Column names of the wide export, in file order, with the canonical column each holds.
EXPORT_HEADERS = [
    ("Customer ID", "customer_id"),
    ("Category", "category"),
    ("Item", "item"),
    ("Quantity", "quantity"),
    ("Price Per Unit", "price_per_unit"),
    ("Total Spent", "total_spent"),
    ("Payment Method", "payment_method"),
    ("Location", "location"),
    ("Transaction Date", "transaction_date"),
]


#: Rows of an exported file at most, about 100 MB.
FILE_ROWS = 1_000_000


class SchemaMappingError(ValueError):
    """A CSV header lacks a column for one of the four canonical fields."""


def write_export(ledger: DataFrame, path: str) -> str:
    """Write the wide ledger as CSV with the export's display headers into a new folder ``path``."""
    text = {
        "total_spent": F.col("total_spent").try_cast("decimal(24,4)").cast("string"),
        "price_per_unit": F.col("price_per_unit").try_cast("decimal(24,4)").cast("string"),
        "transaction_date": F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss"),
    }
    cols = [
        text.get(src, F.col(src).cast("string")).alias(name) for name, src in EXPORT_HEADERS if src in ledger.columns
    ]
    ledger.select(*cols).write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_wide(ledger: DataFrame, path: str) -> None:
    """Write the wide ledger as CSV into the new folder ``path``, every value as it is.

    No file has more than ``FILE_ROWS`` rows, since each is later read by one task.
    """
    moment = F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    value = lambda name: moment if name == "transaction_date" else F.col(name).cast("string")
    rows = ledger.select(*[value(name).alias(title) for title, name in EXPORT_HEADERS])
    rows.write.mode("errorifexists").options(maxRecordsPerFile=FILE_ROWS, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def import_ledger(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Import CSV files at ``path`` into the new table ``folder``/rows; returns the load report.

    Records are checked like the ledger table's own.  Rejected ones are stored too, with
    their reason.  Quoted fields may hold line breaks, so each file is read by one task.
    A header without a column for one of the canonical fields is a
    :class:`SchemaMappingError`.
    """
    raw = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    found = map_columns(raw.columns)
    text = {name: F.col("`" + column.replace("`", "``") + "`") for name, column in found.items()}
    date = stripped(text["transaction_date"])
    rows = raw.select(
        text["customer_id"].alias("customer_id"),
        text["category"].alias("category"),
        stripped(text["total_spent"]).try_cast("double").alias("total_spent"),
        F.coalesce(up.parse_date(date), date.try_cast("timestamp_ntz")).alias("transaction_date"),
    )
    classified(rows).withColumn("kept", F.col("drop_reason").isNull()).write.mode("errorifexists").partitionBy("kept").parquet(f"{folder}/rows")
    mapping = F.create_map(*[F.lit(x) for name, column in found.items() for x in (name, column.strip("\ufeff"))])
    return count_reasons(spark.read.parquet(f"{folder}/rows")).withColumn("column_mapping", mapping)


def imported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows that :func:`import_ledger` kept."""
    rows = spark.read.parquet(f"{folder}/rows").where("kept = 'true'")
    return rows.select("customer_id", "category", "amount", "txn_ts", F.to_date("txn_ts").alias("txn_date"))


def map_columns(names: list[str]) -> dict[str, str]:
    """Canonical column -> source column name, by normalised name and ordered aliases."""
    norm = [up.normalise_text(n) for n in names]
    out = {}
    for _, canonical, aliases in up.CANONICAL:
        for a in aliases:
            if a in norm:
                out[canonical] = names[norm.index(a)]
                break
        else:
            raise SchemaMappingError(f"missing column: {canonical}")
    return out


def read_csv_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Canonical rows of CSV files at ``path`` (header row, any column order and naming).

    Every field is read as text (no type inference: '007' stays '007') and
    validated like an uploaded record; rejected rows are dropped.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    m = map_columns(raw.columns)
    t = raw.select(
        F.trim(F.col(f"`{m['customer_id']}`")).alias("customer_id"),
        F.trim(F.col(f"`{m['category']}`")).alias("category"),
        F.trim(F.col(f"`{m['total_spent']}`")).alias("amount_text"),
        F.trim(F.col(f"`{m['transaction_date']}`")).alias("date_text"),
    )
    ok_amount = F.col("amount_text").rlike(up.PLAIN_DECIMAL)
    ts = up.parse_date(F.col("date_text"))
    keep = (
        (F.coalesce(F.col("customer_id"), F.lit("")) != "")
        & (F.coalesce(F.col("category"), F.lit("")) != "")
        & F.coalesce(ok_amount, F.lit(False))
        & ts.isNotNull()
    )
    rows = t.where(keep).select(
        "customer_id", "category", F.col("amount_text").cast("double").alias("amount"), ts.alias("txn_ts")
    )
    return rows.where(F.col("amount") > 0).withColumn("txn_date", F.to_date("txn_ts"))
