"""Allow or block URLs by host and path rules, held in a cascade of Bloom filters.

Every URL has a few keys: its host and parent domains, each with the beginnings of its
path that rules may have.  The first filter holds the listed keys, the second the keys
of the corpus that pass the first by mistake, the third the listed keys that pass the
second, and so on until no mistake is left.  Over the corpus's complete key universe
the answer is then exact, and reading it takes bit tests only, no join.

The first filter's error rate is the listed keys' share of the universe, so mistakes,
and with them all filters, stay as small as the rule list that the caller holds.

A null URL, or one without ``://``, has an empty host and path and no rule.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.runtime import cut_lineage

#: What a rule list says of hosts and the beginnings of their paths.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
DEFAULT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Level = tuple[int, int, int, Column]  # seed, bits, tests a key, words of 64 bits


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``."""
    at = F.locate("://", F.col("url"))
    rest = F.when(at > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _keys(rules: dict[str, str]) -> Column:
    """All keys of a URL that a rule could have."""
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    most = max(rule.split("/")[0].count(".") + 1 for rule in rules)  # labels that a rule's host has
    every = F.split("host", "\\.")
    labels = F.slice(every, F.greatest(F.size(every) - most + 1, F.lit(1)), F.lit(most))
    hosts = F.transform(labels, lambda x, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.array(*(F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths))
    return F.array_compact(F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path)))))


def _places(key: Column, seed: int, bits: int, tests: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(tests)]


def _passes(key: Column, level: Level) -> Column:
    seed, bits, tests, words = level
    bit = lambda place: F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
    return reduce(Column.__and__, map(bit, _places(key, seed, bits, tests)))


def _level(keys: DataFrame, count: int, error: float, seed: int) -> Level:
    tests = max(1, round(-math.log2(error)))
    bits = 64 * math.ceil(max(1, count) * tests / math.log(2) / 64)
    places = keys.select(F.explode(F.array(*_places(F.col("key"), seed, bits, tests))).alias("place"))
    words = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("set"))
    found = dict(words.collect())  # the filter itself
    values = json.dumps([found.get(i, 0) for i in range(bits // 64)])
    return seed, bits, tests, F.from_json(F.lit(values), "array<bigint>")


def cascade(listed: DataFrame, universe: DataFrame, seed: int = 0) -> list[Level]:
    """Filters that tell ``listed`` keys from all others of the ``universe`` without error."""
    inside, outside = universe.join(listed, "key", "left_semi"), universe.join(listed, "key", "left_anti")
    count, others = inside.count(), outside.count()
    levels: list[Level] = []
    error = max(1, count) / max(2, count + others)
    while count:
        levels.append(_level(inside, count, min(error, 0.5), seed + len(levels)))
        mistakes = cut_lineage(outside.where(_passes(F.col("key"), levels[-1])), "mistakes")
        inside, outside, count, error = mistakes, inside, mistakes.count(), 0.5
    return levels


def member(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed."""
    answer = F.lit(len(levels) % 2 == 1)
    for place in range(len(levels) - 1, -1, -1):
        answer = F.when(_passes(key, levels[place]), answer).otherwise(F.lit(place % 2 == 1))
    return answer


def judged(urls: DataFrame, rules: dict[str, str] | None = None, default: str = DEFAULT) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``."""
    rules = RULES if rules is None else rules
    spark, keyed = urls.sparkSession, with_parts(urls).withColumn("_keys", _keys(rules) if rules else F.array().cast("array<string>"))
    universe = cut_lineage(keyed.select(F.explode("_keys").alias("key")).distinct(), "keys")
    table = lambda keys: spark.range(1).select(F.explode(F.array(*map(F.lit, keys)).cast("array<string>")).alias("key"))
    listed = cascade(table(rules), universe)
    blocked = cascade(table([k for k, verdict in rules.items() if verdict == "block"]), universe, seed=100)
    fitting = F.transform(F.filter("_keys", lambda key: member(key, listed)), lambda key: F.struct(F.char_length(key).alias("size"), key.alias("key")))
    out = keyed.withColumn("rule", F.array_max(fitting)["key"]).drop("_keys")
    return out.withColumn("verdict", F.when(F.col("rule").isNull(), default).when(member(F.col("rule"), blocked), "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
