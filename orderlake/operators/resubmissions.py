"""Intake records that submit an earlier record again under a new id."""

from __future__ import annotations

import hashlib
import json
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.session import fresh_path

_EXACT = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN)


def _number(text: str) -> Decimal:
    value = Decimal(text)
    return value.normalize(_EXACT) if value else Decimal(0)


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def content_digest(text: str | None) -> str | None:
    """A digest that two texts share exactly if they hold equal JSON objects; None if there is no object.

    Key order, white space and escapes make no difference, nor does the way a number is written. Of a
    repeated key the last value counts. An object nested too deeply to read has no digest.
    """
    try:
        found = json.loads(
            text or "", parse_int=_number, parse_float=_number, parse_constant=_refuse, object_hook=lambda o: dict(sorted(o.items()))
        )
        return hashlib.sha256(repr(found).encode()).hexdigest() if isinstance(found, dict) else None
    except (ValueError, ArithmeticError, RecursionError):
        return None


@F.pandas_udf(StringType())
def _digests(payloads: pd.Series) -> pd.Series:
    return payloads.map(content_digest, na_action=None)


def resubmitted_records(intake: DataFrame) -> DataFrame:
    """``intake_id, first_intake_id`` of each record whose payload equals that of an earlier one.

    The first record of a submission has the smallest ``received_at``, then the smallest ``intake_id``.
    Digests are written once, and only those that occur more than once are joined back.
    """
    path = fresh_path(intake.sparkSession, "intake_digests")
    intake.select("intake_id", "received_at", _digests("payload").alias("digest")).where("digest is not null").write.parquet(path)
    records = intake.sparkSession.read.parquet(path)
    first = F.min(F.struct("received_at", "intake_id")).getField("intake_id").alias("first_intake_id")
    repeated = records.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
    return records.join(repeated, "digest").where("intake_id <> first_intake_id").select("intake_id", "first_intake_id")
