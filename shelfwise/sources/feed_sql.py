"""SQL (DuckDB dialect) statement of the feed validation, for cross-checking.

``VALID_LINES`` is a common table expression ``valid`` over a ``branch_sales``
table: one typed row per valid id, the same rows that
:func:`shelfwise.sources.feed.valid_lines` produces.  The helpers render the
exact-rounding formulas of :mod:`shelfwise.functions.columns` as SQL text.
"""

from __future__ import annotations

REQUIRED_NOT_NULL = " AND ".join(
    f"{c} IS NOT NULL"
    for c in (
        "branch_id",
        "city",
        "product_id",
        "category",
        "units_sold",
        "revenue",
        "stock_remaining",
        "sale_date",
    )
)

DATE_OK = "coalesce(strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') = sale_date, false)"

VALID_LINES = f"""valid AS (
    SELECT DISTINCT id, branch_id, city, product_id, category, units_sold,
           CAST(revenue AS DECIMAL(18,2)) AS revenue, stock_remaining,
           CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date
    FROM branch_sales
    WHERE {REQUIRED_NOT_NULL} AND {DATE_OK}
)"""


def cents(expr: str) -> str:
    return f"CAST(({expr}) * 100 AS BIGINT)"


def ratio_half_up(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded to ``places`` decimals, ties away from zero."""
    s = 10**places
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    rounded = f"CAST((abs({n}) * {2 * s} + abs({d})) // (abs({d}) * 2) AS DOUBLE)"
    return f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * {rounded} / {s} END)"


def ratio_half_even(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded to ``places`` decimals, ties to even."""
    s = 10**places
    n, d = f"CAST(({num}) AS HUGEINT)", f"abs(CAST(({den}) AS HUGEINT))"
    whole, rest = f"(abs({n}) * {s} // {d})", f"(abs({n}) * {s} % {d})"
    bump = f"(CASE WHEN 2 * {rest} > {d} OR (2 * {rest} = {d} AND {whole} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {d} > 0 THEN sign({n}) * sign({den}) * CAST({whole} + {bump} AS DOUBLE) / {s} END)"


def with_valid(body: str, *ctes: str) -> str:
    """``WITH valid AS (...), <ctes> <body>``."""
    parts = [VALID_LINES, *ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body
