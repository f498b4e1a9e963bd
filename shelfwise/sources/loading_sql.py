"""Independent SQL statements (DuckDB dialect) of the quarantine and quality report."""

from shelfwise.sources.feed_sql import DATE_OK, REQUIRED_NOT_NULL

_REASON = (
    "CASE WHEN branch_id IS NULL THEN 'missing branch_id' WHEN city IS NULL THEN 'missing city' "
    "WHEN product_id IS NULL THEN 'missing product_id' WHEN category IS NULL THEN 'missing category' "
    "WHEN units_sold IS NULL THEN 'missing units_sold' WHEN revenue IS NULL THEN 'missing revenue' "
    "WHEN stock_remaining IS NULL THEN 'missing stock_remaining' WHEN sale_date IS NULL THEN 'missing sale_date' "
    f"WHEN NOT {DATE_OK} THEN 'bad sale_date' END"
)

SALES_REJECTS_SQL = f"""
SELECT DISTINCT id, {_REASON} AS reason, sale_date AS raw_sale_date, created_at
FROM branch_sales
WHERE {_REASON} IS NOT NULL
"""

LOAD_QUALITY_REPORT_SQL = f"""
WITH per_id AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS load_date, id,
           {_REASON} IS NOT NULL AS rejected,
           coalesce({_REASON} IS NULL AND
                    CAST(timezone('UTC', created_at) AS DATE) - CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) > 2,
                    false) AS late,
           count(*) AS copies
    FROM branch_sales GROUP BY 1, 2, 3, 4
)
SELECT load_date, CAST(sum(copies) AS BIGINT) AS received, count(*) AS distinct_ids,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_copies,
       count(*) FILTER (WHERE rejected) AS rejected, count(*) FILTER (WHERE late) AS late_lines
FROM per_id GROUP BY load_date
"""

DAILY_SALES_LOAD_SQL = f"""
WITH valid AS (
    SELECT DISTINCT id, branch_id, city, product_id, category, units_sold,
           CAST(revenue AS DECIMAL(18,2)) AS revenue, stock_remaining,
           CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date, created_at
    FROM branch_sales
    WHERE {REQUIRED_NOT_NULL} AND {DATE_OK}
)
SELECT id, branch_id, city, product_id, category, units_sold, revenue, stock_remaining, sale_date,
       coalesce(created_at, (SELECT max(created_at) FROM branch_sales)) AS created_at,
       strftime(sale_date, '%Y-%m') AS sale_month
FROM valid
"""

CONFORM_SALES_SQL = f"""
SELECT id, branch_id, city, product_id, category, units_sold, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       stock_remaining,
       CASE WHEN {DATE_OK} THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
       sale_date AS raw_sale_date, created_at, {_REASON} AS reject_reason
FROM branch_sales
"""

#: The fact table after merging all lines loaded before 2025.
MERGE_SALES_BATCH_SQL = """
WITH valid AS (
    SELECT DISTINCT id, branch_id, city, product_id, category, units_sold,
           CAST(revenue AS DECIMAL(18,2)) AS revenue, stock_remaining,
           CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date, created_at
    FROM branch_sales
    WHERE branch_id IS NOT NULL AND city IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
      AND units_sold IS NOT NULL AND revenue IS NOT NULL AND stock_remaining IS NOT NULL AND sale_date IS NOT NULL
      AND coalesce(strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') = sale_date, false)
)
SELECT id, branch_id, city, product_id, category, units_sold, revenue, stock_remaining, sale_date, created_at,
       strftime(sale_date, '%Y-%m') AS sale_month
FROM valid
WHERE created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""
