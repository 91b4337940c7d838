"""Column expressions shared by the operators.

Everything here builds native Spark expressions, so the work stays inside
whole-stage code generation. Parsers never raise on bad input: they return
NULL, which works the same whether or not ANSI mode is on.
"""

from fundlake.functions.parsing import (
    parse_day_month_year,
    parse_iso_date,
    parse_iso_date_or_datetime,
    parse_month,
    parse_plain_number,
    parse_thousands_number,
    strip_text,
)
from fundlake.functions.mapping import (
    KYC_VALID,
    TRANSACTION_TYPE_SYNONYMS,
    canonical_code,
    clamp,
    repair_return,
    standardize_kyc,
    standardize_transaction_type,
)

__all__ = [
    "KYC_VALID",
    "TRANSACTION_TYPE_SYNONYMS",
    "canonical_code",
    "clamp",
    "parse_day_month_year",
    "parse_iso_date",
    "parse_iso_date_or_datetime",
    "parse_month",
    "parse_plain_number",
    "parse_thousands_number",
    "repair_return",
    "standardize_kyc",
    "standardize_transaction_type",
    "strip_text",
]
