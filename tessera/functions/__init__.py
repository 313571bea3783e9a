"""Column expressions shared by the readers and operators."""

from tessera.functions.parse import (
    DECIMAL_TEXT,
    FEATURE_NUMBER,
    JAVA_DOUBLE,
    TOKEN_DELIMITERS,
    is_decimal_text,
    matches,
    yyyymmdd_date,
)

__all__ = [
    "DECIMAL_TEXT",
    "FEATURE_NUMBER",
    "JAVA_DOUBLE",
    "TOKEN_DELIMITERS",
    "is_decimal_text",
    "matches",
    "yyyymmdd_date",
]
