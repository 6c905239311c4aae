"""Intermediate tables in the cluster's shared folder, and what all operators ask of their input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import fresh_path


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared folder and read them back.

    What follows no longer depends on the tasks that made the rows, so a lost executor costs a
    reread and not a recomputation, and several readers share one computation.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def one_row_per_key(rows: DataFrame, key: str, smallest: Column) -> DataFrame:
    """``rows`` with each value of ``key`` once; of those that share one, the row with the ``smallest`` stays.

    Rows without a key are left out, since no result could name them. Only keys are shuffled, and the rows
    of those that repeat; where any do, the result is written out.
    """
    named = rows.filter(F.col(key).isNotNull())
    repeated = staged(named.groupBy(key).count().filter("count > 1").select(key), "repeated-keys")
    if repeated.isEmpty():
        return named
    row = F.min_by(F.struct("*"), smallest).alias("row")
    firsts = named.join(repeated, key, "left_semi").groupBy(F.col(key).alias("_key")).agg(row).select("row.*")
    return staged(named.join(repeated, key, "left_anti").union(firsts), "distinct-rows")


def one_row_per_document(documents: DataFrame) -> DataFrame:
    """``documents`` with each ``doc_id`` once: the row with the smallest text. Those without one are left out."""
    return one_row_per_key(documents, "doc_id", F.coalesce("text", F.lit("")))
