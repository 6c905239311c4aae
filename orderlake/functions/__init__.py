"""Column expressions shared by the operators."""
from orderlake.functions.money import r2
from orderlake.functions.rows import row_digest

__all__ = [
    "r2",
    "row_digest",
]
