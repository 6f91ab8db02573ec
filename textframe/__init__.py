"""textframe: text analytics on Spark DataFrames.

Documents become tables with one word (or n-gram, sentence, section) per
row; every analysis is a composable ``DataFrame -> DataFrame`` operator
built from Spark SQL expressions, joins, aggregates and windows, with
MLlib for topic models.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
