"""termtally: count how often vocabulary terms occur in categorized text, on Spark.

The library turns a stored crawl of job boards into skill mentions, counts vocabulary
terms per job category, publishes the counts into a serving table and produces chart
data from it.  Every operator is a DataFrame -> DataFrame (or Column -> Column)
function; the caller owns the SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
