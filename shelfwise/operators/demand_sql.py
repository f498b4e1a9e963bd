"""Independent SQL statement (DuckDB dialect) of the expected demand."""

from shelfwise.sources.feed_sql import with_valid

EXPECTED_DEMAND_SQL = with_valid("""
SELECT v.id, p.avg_units AS base_units,
       CASE WHEN m.month IS NULL THEN 1.0 ELSE m.factor END AS month_factor,
       CASE WHEN isodow(v.sale_date) >= 6 THEN 1.2 ELSE 1.0 END AS weekend_factor,
       b.base_revenue_multiplier AS branch_factor,
       p.avg_units * (CASE WHEN m.month IS NULL THEN 1.0 ELSE m.factor END)
           * (CASE WHEN isodow(v.sale_date) >= 6 THEN 1.2 ELSE 1.0 END) * b.base_revenue_multiplier AS expected_units
FROM valid v
LEFT JOIN products p ON p.product_id = v.product_id
LEFT JOIN month_factors m ON m.month = month(v.sale_date)
LEFT JOIN branches b ON b.branch_id = v.branch_id
""")

#: Works on the expected demand line by line.
MONTH_FACTOR_REVIEW_SQL = f"""
WITH planned AS (
    SELECT e.base_units * e.weekend_factor * e.branch_factor AS plan_units, s.units_sold,
           CAST(month(CAST(s.sale_date AS DATE)) AS INTEGER) AS month
    FROM ({EXPECTED_DEMAND_SQL}) e JOIN (SELECT DISTINCT id, units_sold, sale_date FROM branch_sales) s ON s.id = e.id
    WHERE e.base_units IS NOT NULL AND e.branch_factor IS NOT NULL
)
SELECT month, count(*) AS lines, CAST(sum(units_sold) AS BIGINT) AS actual_units,
       (SELECT factor FROM month_factors m WHERE m.month = planned.month) AS sheet_factor,
       CASE WHEN sum(plan_units) <> 0 THEN sum(units_sold) / sum(plan_units) END AS implied_factor
FROM planned GROUP BY month
"""
