"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Every measure is a column expression over the whole text, so a rule change is a
change of :data:`RULES`, never of code that touches rows.

A null or empty text has no words and fails the length rule.  Repeated rows are
judged one by one, and other columns of the input pass through; an input column
that has the name of a measure is replaced by it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.runtime import cut_lineage

SPACES = "[ \\t\\n\\x0B\\f\\r]+"

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that for it with as on are this be by was or an a "
    "der die und das den von zu mit ist im für auf ein eine nicht sich dem des auch "
    "le la les des et en un une du que qui dans pour pas est sur par au avec "
    "el los las del y se por con para es lo como más su al"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= measure <= high``; an open end is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Rules every document must pass.
BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_words", "repeat_ratio", high=0.5),
)

#: Rules on form, judged for documents that pass the base rules.
RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbol_ratio", high=0.25),
    Rule("stop_words", "stop_ratio", low=0.04),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
    Rule("shouting", "upper_ratio", high=0.6),
)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules read, as chained projections that Catalyst keeps in one stage."""
    blank = r"^[ \t\n\x0B\f\r]*\z"
    words, grams, placed, starts = (F.col(c) for c in ("_words", "_grams", "_placed", "_starts"))
    next_is, last_is = (lambda x, i: F.get(placed, i + 1)["gram"] == x["gram"]), (lambda x, i: F.get(placed, i - 1)["gram"] == x["gram"])
    n_words = F.size(words).cast("long")
    ratio = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    out = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    out = out.withColumns(
        {
            "_words": F.array_remove(F.split("_text", SPACES), ""),
            "_lines": F.filter(F.split("_text", "\n"), lambda x: ~x.rlike(blank)),
        }
    )
    out = out.withColumns(
        {
            # 3-word windows by hash; the last two words start none
            "_grams": F.when(
                F.size(words) > 2,
                F.slice(F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2))), F.lit(1), F.size(words) - 2),
            ).otherwise(F.array().cast("array<bigint>")),
        }
    )
    out = out.withColumn(
        "_placed",
        F.when(
            F.size(F.array_distinct(grams)) < F.size(grams),
            F.sort_array(F.transform(grams, lambda x, i: F.struct(x.alias("gram"), i.alias("at")))),
        ),
    )
    out = out.withColumn("_starts", F.array_sort(F.transform(F.filter(placed, lambda x, i: next_is(x, i) | last_is(x, i)), lambda x: x["at"])))
    covered = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))).cast("long"))
    out = out.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")),
            "n_stop_words": F.size(F.filter(words, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long"),
            "n_upper": F.regexp_count("_text", F.lit("[A-Z]")).cast("long"),
        }
    )
    out = out.withColumns(
        {
            "repeat_ratio": ratio(F.col("n_repeat_words"), F.col("n_words")),
            "mean_word_chars": ratio(F.col("word_chars"), F.col("n_words")),
            "symbol_ratio": ratio(F.col("n_symbols"), F.col("n_words")),
            "stop_ratio": ratio(F.col("n_stop_words"), F.col("n_words")),
            "dup_line_ratio": ratio(F.col("n_dup_lines"), F.col("n_lines")),
            "upper_ratio": ratio(F.col("n_upper"), F.col("word_chars")),
        }
    )
    return out.drop("_text", "_words", "_lines", "_grams", "_placed", "_starts")


def broken(rules: tuple[Rule, ...]) -> Column:
    """True where any of the rules is broken."""
    tests = [F.col(r.measure) < r.low for r in rules if r.low is not None] + [F.col(r.measure) > r.high for r in rules if r.high is not None]
    return reduce(Column.__or__, tests, F.lit(False))


def judged(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document."""
    return measured(docs).withColumn("base_failed", broken(base)).withColumn("kept", ~F.col("base_failed") & ~broken(rules))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with the columns they came with.

    Verdicts are stored before they filter: a filter pushed below the projections would
    repeat their expressions many times over.
    """
    verdicts = judged(docs.select(F.struct("*").alias("_row"), F.col("text"))).select("_row", "kept")
    return cut_lineage(verdicts, "quality").where("kept").select("_row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged(docs).select(*columns, "stop_ratio", "symbol_ratio", "upper_ratio", "mean_word_chars", "dup_line_ratio")
