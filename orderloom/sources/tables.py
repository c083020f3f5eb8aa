"""Typed scans of the stored tables.

Each table is read with its declared schema and cast by column name. Time
columns written by older producers may hold NaN for a missing value; the
``order_events`` and ``order_log`` readers turn those into NULL so that
``IS NULL`` tests mean "milestone not reached".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom import schemas
from orderloom.functions import nan_to_null

ORDER_TIME_COLUMNS = ("arrival_time", "due_date", "start_pick_time", "end_pick_time")
LOG_TIME_COLUMNS = ("t", "due_date")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def cast_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema (no inference)."""
    return cast_by_name(spark.read.schema(schema).parquet(path), schema)


def nan_as_null(df: DataFrame, columns) -> DataFrame:
    """Replace NaN by NULL in the given DOUBLE columns."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


class Tables:
    """The warehouse tables of one folder, read lazily with their schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, typed, NaN kept."""
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def shifts(self) -> DataFrame:
        return self.raw("shifts")

    def skills(self) -> DataFrame:
        return self.raw("skills")

    def pickers(self) -> DataFrame:
        return self.raw("pickers")

    def roster_edits(self) -> DataFrame:
        return self.raw("roster_edits")

    def order_events(self) -> DataFrame:
        return nan_as_null(self.raw("order_events"), ORDER_TIME_COLUMNS)

    def order_log(self) -> DataFrame:
        return nan_as_null(self.raw("order_log"), LOG_TIME_COLUMNS)

    def picker_states(self) -> DataFrame:
        return self.raw("picker_states")

    def log_deliveries(self) -> DataFrame:
        return self.raw("log_deliveries")

    def log_delivery_rows(self) -> DataFrame:
        return self.raw("log_delivery_rows")
