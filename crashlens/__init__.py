"""crashlens: road-crash record analytics on Spark.

Loads the crash tables (crash reports, vehicles, people, charges, damaged
property, licence endorsements and restrictions), answers the ten standard
crash questions in two readings, and offers reusable top-k, ranking,
join-count, data-quality, trend, streaming and approximate operators.
"""

__version__ = "0.1.0"
