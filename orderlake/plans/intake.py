"""Loading intake records into the order table, exactly once.

Loads are numbered. Each writes its accepted rows to ``table_root/load=<n>/``, its rejected records with
reasons to ``quarantine_root/load=<n>/``, and last its ledger entry, ``table_root/_ledger/load=<n>/``: the
intake id of every record it decided on, with the order key if the record was accepted. The ledger entry
commits the load. A load stopped before it is not read by anyone; the next one takes the same number and
overwrites what it left, with whatever records are pending by then.

A load takes the records the ledger doesn't name. It checks their keys against those of earlier loads, so
a retry that arrives later is rejected and the order table holds every key once. (Parquet readers skip
folders whose names start with ``_``.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.contract import ORDER_COLUMNS, ORDER_SCHEMA
from orderlake.operators import conform
from orderlake.sources.tables import read_if_present


@dataclass(frozen=True)
class IntakeLoadResult:
    load_id: int | None
    records_read: int
    accepted: int
    rejected: int
    appended: int


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    schema = "intake_id bigint, order_id bigint, load int"
    found = read_if_present(spark, f"{root}/_ledger", schema)
    return found if found is not None else spark.createDataFrame([], schema)


def read_loaded_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The order rows that committed loads appended (empty before the first load)."""
    root = table_root.rstrip("/")
    rows = read_if_present(spark, root, StructType([*ORDER_SCHEMA.fields, StructField("load", IntegerType())]))
    if rows is None:
        return spark.createDataFrame([], ORDER_SCHEMA)
    last = _ledger(spark, root).agg(F.max("load")).first()[0] or 0
    return rows.where(F.col("load") <= last).select(*ORDER_COLUMNS)


def load_intake(intake: DataFrame, table_root: str, quarantine_root: str, *existing: DataFrame) -> IntakeLoadResult:
    """Conforms the intake records not loaded yet; appends accepted rows, quarantines the rest.

    ``existing`` are further order tables whose keys are taken (those of loaded rows always are).
    Counts cover every record of ``intake``, loaded now or by an earlier run.
    """
    spark = intake.sparkSession
    root = table_root.rstrip("/")
    ledger = _ledger(spark, root)
    last = ledger.agg(F.max("load")).first()[0] or 0
    pending = intake.join(ledger.select("intake_id"), "intake_id", "left_anti")
    load_id, appended = None, 0
    if not pending.isEmpty():
        load_id = last + 1
        taken = ledger.where(F.col("order_id").isNotNull()).select("order_id")
        for table in existing:
            taken = taken.union(table.select("order_id"))
        conformed = conform.conform_intake(pending, taken.distinct(), staging=f"{root}/_checked/load={load_id}")
        conformed.write.mode("overwrite").parquet(f"{root}/_staging/load={load_id}")
        staged = spark.read.parquet(f"{root}/_staging/load={load_id}")
        conform.accepted_rows(staged).select(*ORDER_COLUMNS).write.mode("overwrite").parquet(f"{root}/load={load_id}")
        conform.rejected_rows(staged).write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/load={load_id}")
        accepted_key = F.when(F.size("reasons") == 0, F.col("order_id"))
        decided = staged.select("intake_id", accepted_key.alias("order_id"))
        decided.write.mode("overwrite").parquet(f"{root}/_ledger/load={load_id}")
        appended = decided.where(F.col("order_id").isNotNull()).count()

    mine = _ledger(spark, root).join(intake.select("intake_id"), "intake_id", "left_semi")
    counts = mine.agg(F.count(F.lit(1)).alias("read"), F.count("order_id").alias("accepted")).first()
    return IntakeLoadResult(load_id, counts["read"], counts["accepted"], counts["read"] - counts["accepted"], appended)


def load_summary(spark: SparkSession, result: IntakeLoadResult) -> DataFrame:
    """The run summary: ``records_read, accepted, rejected``."""
    return spark.createDataFrame(
        [(result.records_read, result.accepted, result.rejected)],
        "records_read bigint, accepted bigint, rejected bigint",
    )
