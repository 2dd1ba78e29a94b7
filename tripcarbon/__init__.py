"""Trip emissions analytics on Spark.

Loads delivered taxi-trip files of several fleets, removes duplicate and
implausible trips, adds CO2, speed and calendar columns from an emissions
lookup, checks data quality, and reports each fleet's largest trip, its
heaviest and lightest hours, weekdays, weeks and months, and its monthly
totals. Everything is a composable DataFrame function on Spark's own
operators.
"""

__version__ = "0.1.0"
