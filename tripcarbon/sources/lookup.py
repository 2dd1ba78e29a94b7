"""The vehicle emissions lookup: grams of CO2 per mile by vehicle type.

The lookup is hand-kept and tiny (about ten rows) and does not grow with
the trips. It is read from a CSV file with a header and declared types;
inferring types would make the integer columns INT in Spark but BIGINT
elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUP_SCHEMA = (
    "vehicle_type STRING, fuel_type STRING, mpg_city BIGINT, mpg_highway BIGINT, "
    "co2_grams_per_mile BIGINT, vehicle_year_avg BIGINT"
)


def read_lookup_csv(spark: SparkSession, path: str, schema: str = LOOKUP_SCHEMA) -> DataFrame:
    """The lookup rows as stored: repeats kept, text keeps its case and spaces.

    An empty field is NULL. Malformed numbers fail the read instead of
    silently becoming NULL.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def read_lookup_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
