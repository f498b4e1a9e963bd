"""Independent SQL statements (DuckDB dialect) of the dashboard and chart data."""

from shelfwise.operators.marts_sql import _INVENTORY, _ITEM_TOTALS
from shelfwise.sources.feed_sql import cents, ratio_half_even, with_valid

FILTER_DOMAINS_SQL = with_valid("""
SELECT coalesce((SELECT list(city ORDER BY city) FROM (SELECT DISTINCT city FROM valid)), []) AS cities,
       coalesce((SELECT list(category ORDER BY category) FROM (SELECT DISTINCT category FROM valid)), [])
           AS categories,
       (SELECT min(sale_date) FROM valid) AS first_date,
       (SELECT max(sale_date) FROM valid) AS last_date
""")

FILTER_SALES_SQL = with_valid("""
SELECT id, branch_id, city, product_id, category, units_sold, revenue, stock_remaining, sale_date FROM valid
""")

KPI_SUMMARY_SQL = with_valid("""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units,
       avg(stock_remaining) AS avg_stock,
       (SELECT count(*) FROM risk WHERE stock_out_risk = 'HIGH') AS high_risk_items
FROM valid
""", _ITEM_TOTALS, _INVENTORY)

DASHBOARD_KPI_CUBE_SQL = with_valid("""
SELECT ci.city, ca.category, count(v.id) AS matched_lines,
       CAST(coalesce(sum(v.revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(sum(v.units_sold), 0) AS BIGINT) AS total_units,
       avg(v.stock_remaining) AS avg_stock
FROM (SELECT DISTINCT city FROM valid UNION ALL SELECT NULL) ci
CROSS JOIN (SELECT DISTINCT category FROM valid UNION ALL SELECT NULL) ca
LEFT JOIN valid v ON (ci.city IS NULL OR v.city = ci.city) AND (ca.category IS NULL OR v.category = ca.category)
GROUP BY ci.city, ca.category
""")

WEEKLY_CITY_TREND_SQL = with_valid("""
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, city,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM valid GROUP BY 1, 2
""")

PEAK_WEEK_SQL = with_valid("""
SELECT week_start, city, total_revenue FROM (
    SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, city,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
    FROM valid GROUP BY 1, 2
) t
ORDER BY total_revenue DESC, week_start, city
LIMIT 1
""")

CATEGORY_REVENUE_SHARE_SQL = with_valid(f"""
SELECT category, revenue, CAST(sum(revenue) OVER () AS DECIMAL(18,2)) AS grand_total,
       {ratio_half_even('c * 100', 'sum(c) OVER ()', 1)} AS share_pct
FROM (
    SELECT category, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, sum({cents('revenue')}) AS c
    FROM valid GROUP BY 1
) g
ORDER BY revenue DESC, category
""")

CITY_CATEGORY_MATRIX_SQL = with_valid("""
SELECT ci.city, co.category, CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) AS revenue, co.category_order
FROM (SELECT DISTINCT city FROM valid) ci
CROSS JOIN (
    SELECT category, CAST(row_number() OVER (ORDER BY sum(revenue) DESC, category) AS INTEGER) AS category_order
    FROM valid GROUP BY category
) co
LEFT JOIN (SELECT city, category, sum(revenue) AS revenue FROM valid GROUP BY 1, 2) p
    ON p.city = ci.city AND p.category = co.category
""")

_DAILY = """daily AS (
    SELECT sale_date, CAST(sum(units_sold) AS BIGINT) AS actual_units, isodow(sale_date) >= 6 AS is_weekend
    FROM valid GROUP BY sale_date
)"""

_BASELINE = f"""baseline AS (
    SELECT sale_date, actual_units,
           CAST(greatest({ratio_half_even('sum(actual_units) OVER w', 'count(*) OVER w', 0)}, 0) AS BIGINT)
               AS forecast_units,
           coalesce(stddev_samp(actual_units) OVER w, 0) AS s
    FROM daily
    WINDOW w AS (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

DAILY_UNITS_SQL = with_valid("SELECT * FROM daily", _DAILY)

BASELINE_FORECAST_SQL = with_valid("SELECT sale_date, actual_units, forecast_units FROM baseline", _DAILY, _BASELINE)

FORECAST_BAND_SQL = with_valid("""
SELECT sale_date, forecast_units, greatest(forecast_units - 0.6 * s, 0.0) AS ci_lower,
       forecast_units + 0.6 * s AS ci_upper
FROM baseline
""", _DAILY, _BASELINE)

BASELINE_ACCURACY_SQL = with_valid("""
SELECT days, r2, r2 * 100 AS accuracy_pct FROM (
    SELECT count(*) AS days,
           CASE WHEN count(*) >= 2 AND count(*) * sum(CAST(actual_units AS HUGEINT) * actual_units)
                     - sum(CAST(actual_units AS HUGEINT)) * sum(CAST(actual_units AS HUGEINT)) > 0
                THEN 1 - CAST(sum(CAST(actual_units - forecast_units AS HUGEINT) * (actual_units - forecast_units))
                              * count(*) AS DOUBLE)
                       / CAST(count(*) * sum(CAST(actual_units AS HUGEINT) * actual_units)
                              - sum(CAST(actual_units AS HUGEINT)) * sum(CAST(actual_units AS HUGEINT)) AS DOUBLE)
           END AS r2
    FROM baseline
) t
""", _DAILY, _BASELINE)
