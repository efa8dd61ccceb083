"""spendlens: spend analytics for transaction ledgers as lazy Spark plans.

Every public function takes DataFrames (or a SparkSession and paths) and
returns DataFrames; nothing collects fact rows to the driver.
"""

__all__ = ["runtime", "sources", "functions", "operators", "plans", "streaming"]
