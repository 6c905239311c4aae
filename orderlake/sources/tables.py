"""Reading the order tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.contract import CHANGE_COLUMNS, INTAKE_SCHEMA, ORDER_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet files at ``path``, or None when nothing was written there yet.

    Only a missing path means that; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table, its fifteen columns in table order."""
    return read_table(spark, tables_dir, "order_rows").select(*ORDER_COLUMNS)


def read_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed, its twenty columns in feed order."""
    return read_table(spark, tables_dir, "order_changes").select(*CHANGE_COLUMNS)


def read_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw intake records."""
    return read_table(spark, tables_dir, "order_intake").select(*INTAKE_SCHEMA.fieldNames())


def key_bounds(rows: DataFrame, key: str = "order_id") -> DataFrame:
    """``min_id, max_id`` of a key over a table; both NULL when it is empty. Only the key
    column is read, and each task reduces it to two values before anything moves."""
    return rows.agg(F.min(key).cast("bigint").alias("min_id"), F.max(key).cast("bigint").alias("max_id"))
