"""Building blocks for the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns in a second engine, over the
same tables registered as views under their names. Ratios are rounded on
integer cents there too, so both engines round the exact value.
"""

from __future__ import annotations

AS_OF = "DATE '2025-10-15'"
MONTH_LO = "DATE '2025-10-01'"
MONTH_HI = "DATE '2025-11-01'"

# Current state of the posting feed.
POSTINGS_CTE = """p AS (
  SELECT * FROM ledger_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
)"""


def round_ratio_sql(num: str, den: str, scale: int, factor: int = 1, type_: str | None = None) -> str:
    """``num / den * factor`` on money rounded half away from zero, NULL for a zero ``den``."""
    n = f"(CAST(({num}) * 100 AS HUGEINT) * {factor * 10**scale})"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    t = type_ or f"DECIMAL(10,{scale})"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) / {10**scale} AS {t}) END)"
