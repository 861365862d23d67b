"""roadpulse: road-traffic position analytics on Apache Spark.

Vehicle positions arrive as a trajectory table or as JSON messages on a
topic. The library keeps the moving ones, computes per-instant link
statistics (vehicle count and mean speed per time step and road link),
stores raw rows and a revision log of the statistics, and answers
reporting queries over both: congested links, speeds per link, trips,
network coverage and message quality.

Every operator is a function from DataFrames to a DataFrame, built from
Spark SQL expressions so that Catalyst can prune columns, push filters
into the scan and plan partial aggregation.
"""

from roadpulse.errors import MissingColumnError, NotFoundError

__all__ = ["MissingColumnError", "NotFoundError"]
__version__ = "0.1.0"
