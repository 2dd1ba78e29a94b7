"""Reading delivered trip files and stacking deliveries of one fleet.

Trip files are Parquet. A fleet's deliveries may drift in layout: a later
file can spell its column names in another case or store a column in a
wider type. Files of one layout are read together in a single multi-path
scan; deliveries of different layouts are read separately and stacked by
name, ignoring case, with Spark widening the types (BIGINT and DOUBLE give
DOUBLE). A multi-path read of unlike files is refused by the Parquet
reader even with ``mergeSchema``, which is why layouts are kept apart.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Every column of one trip file (or folder of like files), as stored."""
    return spark.read.parquet(path)


def monthly_file_paths(folder: str, fleet: str, year: int) -> list[str]:
    """The twelve paths ``{folder}/{fleet}_tripdata_{year}-MM.parquet``."""
    base = folder.rstrip("/")
    return [f"{base}/{fleet}_tripdata_{year:04d}-{m:02d}.parquet" for m in range(1, 13)]


def _read_by_layout(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All rows of all files: one scan for each layout among them, stacked with widened types.

    Only a footer of each file is read to tell the layouts apart. A missing file makes this fail.
    """
    with ThreadPoolExecutor(8) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    alike: dict[str, list[int]] = {}
    for i, schema in enumerate(schemas):
        alike.setdefault(schema.json(), []).append(i)
    return stack_deliveries(*[spark.read.schema(schemas[g[0]]).parquet(*[paths[i] for i in g]) for g in alike.values()])


def read_monthly_files(spark: SparkSession, folder: str, fleet: str, year: int) -> DataFrame:
    """All rows of a fleet's twelve monthly files of one year.

    A missing month makes the read fail, so a partial year is never taken for
    a whole one. Months may store a column in different types (``BIGINT`` in
    some, ``DOUBLE`` in others); the wider one is returned.
    """
    return _read_by_layout(spark, monthly_file_paths(folder, fleet, year))


def read_monthly_range(spark: SparkSession, folder: str, fleet: str, first_year: int, last_year: int) -> DataFrame:
    """All rows of a fleet's monthly files for every month of ``first_year``..``last_year``.

    Every one of the 12 x (years) files must be there; their types may differ as in ``read_monthly_files``.
    """
    paths = [p for y in range(first_year, last_year + 1) for p in monthly_file_paths(folder, fleet, y)]
    return _read_by_layout(spark, paths)


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def rename_like(df: DataFrame, template: DataFrame) -> DataFrame:
    """Rename ``df``'s columns to ``template``'s spelling where they match ignoring case."""
    wanted = _by_lower_name(template)
    mapping = {c: wanted[c.lower()] for c in df.columns if c.lower() in wanted and wanted[c.lower()] != c}
    return df.withColumnsRenamed(mapping) if mapping else df


def stack_deliveries(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Every row of every delivery, with ``first``'s column names and order.

    Columns are matched by name ignoring case; a column missing from a
    delivery is NULL there, and one found only in a later delivery is
    appended at the end. Types are widened by Spark's set-operation type
    coercion. Repeats within and across deliveries are kept (UNION ALL).
    """
    out = first
    for other in others:
        out = out.unionByName(rename_like(other, first), allowMissingColumns=True)
    return out


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """``df``'s columns matched to ``schema`` ignoring case, cast to its types and order.

    Used before appending to an existing table so that the stored types win.
    A column of the schema that ``df`` lacks is NULL.
    """
    have = _by_lower_name(df)
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def schema_drift(spark: SparkSession, first: DataFrame, second: DataFrame) -> DataFrame:
    """Column-by-column comparison of two deliveries' layouts.

    One row per lower-cased column name found in either: its type in each
    delivery (NULL when absent), whether it sits at the same ordinal
    position in both, and whether stacking needs a cast. Only the two
    schemas are read, never the rows.
    """
    def layout(df: DataFrame) -> dict[str, tuple[int, str]]:
        return {f.name.lower(): (i, f.dataType.simpleString().upper()) for i, f in enumerate(df.schema.fields)}

    a, b = layout(first), layout(second)
    keys: list[str] = list(a) + [k for k in b if k not in a]
    rows = []
    for k in keys:
        pa, ta = a.get(k, (None, None))
        pb, tb = b.get(k, (None, None))
        rows.append(
            (
                k,
                ta,
                tb,
                pa is not None and pb is not None and pa == pb,
                ta is not None and tb is not None and ta != tb,
            )
        )
    return spark.createDataFrame(
        rows,
        "column_key STRING, first_type STRING, second_type STRING, same_position BOOLEAN, needs_cast BOOLEAN",
    )
