"""Whole-row expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.contract import ORDER_SCHEMA

FRACTIONAL_COLUMNS = tuple(f.name for f in ORDER_SCHEMA if f.dataType.typeName() in ("float", "double"))

# Canonical JSON of a row: NULL fields kept, timestamps to the microsecond, so equal rows and only
# equal rows give equal text.
CANONICAL_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_digest(columns: Sequence[str], fractional: Sequence[str] = FRACTIONAL_COLUMNS) -> Column:
    """SHA-256 (32 bytes) of a row's canonical JSON over ``columns``.

    Adding zero to the ``fractional`` ones turns -0.0, which equals 0.0 but prints otherwise, into it.
    """
    values = [(F.col(c) + F.lit(0.0)).alias(c) if c in fractional else F.col(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), CANONICAL_JSON), 256))
