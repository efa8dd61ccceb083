"""Ingest raw CSV uploads (one row per physical line) into canonical transactions.

Each file's header (line 0) is mapped to the four canonical columns by
normalised name and ordered alias lists; the mapping is computed per file as
a column expression, so thousands of files with different layouts are
handled by one job.  Record lines are split, validated and either kept or
quarantined with the first failing reason.  A file whose header cannot be
mapped yields no rows and is reported; other files are unaffected.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.columns import stripped

# Ordered header aliases per canonical column (normalised: lower-case a-z0-9 only).
# The first alias present in a header wins; among equal names the leftmost wins.
CUSTOMER_ALIASES = ["customerid", "customer", "userid", "user", "accountid", "account", "clientid", "id"]
CATEGORY_ALIASES = ["category", "spendingcategory", "merchantcategory", "spendcategory", "transactiontype", "type"]
AMOUNT_ALIASES = ["totalspent", "amount", "transactionamount", "amt", "value", "price", "cost", "spend", "debit"]
DATE_ALIASES = ["transactiondate", "date", "posteddate", "postingdate", "txndate"]

CANONICAL = [
    ("customer_col", "customer_id", CUSTOMER_ALIASES),
    ("category_col", "category", CATEGORY_ALIASES),
    ("amount_col", "total_spent", AMOUNT_ALIASES),
    ("date_col", "transaction_date", DATE_ALIASES),
]

# A field after its comma: quoted from end to end, or else everything up to the next
# comma, stray quotes included.  No part is ever tried twice, so time is linear.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Accepted date layouts: shape pattern and parse format.
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss"),
]
REJECT_REASONS = ["malformed", "bad_key", "bad_amount", "bad_date", "non_positive"]


def csv_fields(line: Column) -> Column:
    """Split one CSV record (comma separators, double-quote quoting) into unquoted fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^"(?s:.*)"\z') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def normalise_text(name: str) -> str:
    """Python form of :func:`normalise_name` for header names known without a job."""
    return re.sub("[^a-z0-9]", "", name.lower())


def normalise_name(name: Column) -> Column:
    """Lower-case, then drop everything but a-z and 0-9 (spaces, punctuation, byte-order mark)."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


def _position(names: Column, aliases: list[str]) -> Column:
    return F.coalesce(*[F.nullif(F.array_position(names, F.lit(a)), F.lit(0)) for a in aliases]) - 1


def header_mapping(lines: DataFrame) -> DataFrame:
    """Per upload: 0-based field position of each canonical column, header width and mapping error."""
    head = lines.where(F.col("line_no") == 0).select(
        "upload_id", F.transform(csv_fields(F.col("line")), normalise_name).alias("names")
    )
    cols = [_position(F.col("names"), aliases).cast("int").alias(c) for c, _, aliases in CANONICAL]
    m = head.select("upload_id", F.size("names").alias("n_fields"), *cols)
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(name)) for c, name, _ in CANONICAL])
    return m.withColumn("error", F.when(missing.isNotNull(), F.concat(F.lit("missing column: "), missing)))


def parse_date(text: Column) -> Column:
    parsed = F.coalesce(
        *[F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt))) for shape, fmt in DATE_FORMATS]
    )
    return parsed.cast("timestamp_ntz")


def classify_records(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Record lines of mapped uploads with parsed fields and the first failing reason (null = kept)."""
    recs = lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(r"^\s*$"))
    ok_map = mapping.where(F.col("error").isNull())
    j = recs.join(ok_map, "upload_id")
    f = csv_fields(F.col("line"))
    j = j.withColumn("f", f)

    def field(c: str) -> Column:
        return stripped(F.try_element_at(F.col("f"), F.col(c) + 1))

    j = j.select(
        "upload_id",
        "line_no",
        "line",
        (F.size("f") != F.col("n_fields")).alias("malformed"),
        field("customer_col").alias("customer_id"),
        field("category_col").alias("category"),
        field("amount_col").alias("amount_text"),
        field("date_col").alias("date_text"),
    )
    ts = parse_date(F.col("date_text"))
    amt_ok = F.col("amount_text").rlike(PLAIN_DECIMAL)
    amount = F.when(amt_ok, F.col("amount_text").try_cast("double"))
    j = j.withColumn("txn_ts", ts).withColumn("amount", amount)
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when((F.col("customer_id") == "") | (F.col("category") == ""), F.lit("bad_key"))
        .when(~amt_ok, F.lit("bad_amount"))
        .when(F.col("txn_ts").isNull(), F.lit("bad_date"))
        .when(F.col("amount") <= 0, F.lit("non_positive"))
    )
    return j.withColumn("reason", reason)


def ingest_uploads(lines: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Kept records as canonical rows keyed by (upload_id, line_no)."""
    m = mapping if mapping is not None else header_mapping(lines)
    c = classify_records(lines, m)
    return c.where(F.col("reason").isNull()).select(
        "upload_id",
        "line_no",
        "customer_id",
        "category",
        "amount",
        "txn_ts",
        F.to_date("txn_ts").alias("txn_date"),
    )


def upload_rejects(lines: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Rejected record lines with reason and the raw text."""
    m = mapping if mapping is not None else header_mapping(lines)
    c = classify_records(lines, m)
    return c.where(F.col("reason").isNotNull()).select("upload_id", "line_no", "reason", "line")


def load_report(lines: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """Per upload: record lines read, kept, rejected per reason, and the header mapping error."""
    m = mapping if mapping is not None else header_mapping(lines)
    n_in = (
        lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(r"^\s*$"))
        .groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("n_rows_in"))
    )
    c = classify_records(lines, m).groupBy("upload_id").agg(
        F.count_if(F.col("reason").isNull()).alias("n_rows_out"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REJECT_REASONS],
    )
    out = m.select("upload_id", F.col("error").alias("mapping_error")).join(n_in, "upload_id", "left").join(
        c, "upload_id", "left"
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "upload_id",
        F.coalesce("n_rows_in", zero).alias("n_rows_in"),
        F.coalesce("n_rows_out", zero).alias("n_rows_out"),
        *[F.coalesce(f"n_{r}", zero).alias(f"n_{r}") for r in REJECT_REASONS],
        "mapping_error",
    )
