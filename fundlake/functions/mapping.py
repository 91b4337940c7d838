"""Value standardisation: transaction types, KYC status, codes and ranges."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.parsing import _col, strip_text

# Lower-cased transaction type text and the standard type it maps to; any
# other text, empty or NULL, becomes "Other".
TRANSACTION_TYPE_SYNONYMS: dict[str, str] = {
    "sip": "SIP",
    "systematic investment plan": "SIP",
    "lumpsum": "Lumpsum",
    "one-time": "Lumpsum",
    "redemption": "Redemption",
    "withdrawal": "Redemption",
    "sell": "Redemption",
}

# KYC statuses kept as they are after trimming and upper-casing; anything
# else becomes "N".
KYC_VALID: tuple[str, ...] = ("Y", "N", "P")


def standardize_transaction_type(
    c: Column | str,
    synonyms: dict[str, str] | None = None,
    default: str = "Other",
) -> Column:
    table = synonyms or TRANSACTION_TYPE_SYNONYMS
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])
    key = F.lower(strip_text(c))
    return F.coalesce(F.try_element_at(lookup, key), F.lit(default))


def standardize_kyc(
    c: Column | str, valid: tuple[str, ...] = KYC_VALID, default: str = "N"
) -> Column:
    s = F.upper(strip_text(c))
    return F.when(s.isin(*valid), s).otherwise(F.lit(default))


def repair_return(
    c: Column, low: float = -100.0, high: float = 500.0, fill: float | None = 0.0
) -> Column:
    """Keep a parsed return inside ``[low, high]``; anything else becomes ``fill``."""
    return F.when(c.between(low, high), c).otherwise(F.lit(fill).cast("double"))


def clamp(c: Column | str, low: float, high: float) -> Column:
    """Clamp into ``[low, high]``; NULL stays NULL."""
    x = _col(c)
    return (
        F.when(x < low, F.lit(low))
        .when(x > high, F.lit(high))
        .otherwise(x)
        .cast("double")
    )


def canonical_code(c: Column | str) -> Column:
    """Scheme code text such as ``" 119551.0"`` as the long 119551, else NULL."""
    return F.substring_index(strip_text(F.col(c) if isinstance(c, str) else c.cast("string")), ".", 1).try_cast("long")
