"""Independent SQL statements (DuckDB dialect) of the reports, for cross-checking.

Each constant reads a ``branch_sales`` table and returns what the operator of
the same name in :mod:`shelfwise.operators.reports` returns.
"""

from shelfwise.sources.feed_sql import cents, ratio_half_up, with_valid

SALES_CALENDAR_SQL = with_valid("""
SELECT id, branch_id, city, product_id, category, units_sold, revenue, stock_remaining, sale_date,
       strftime(sale_date, '%W') AS week_number,
       strftime(sale_date, '%m') AS month_number,
       strftime(sale_date, '%Y') AS year
FROM valid
""")

WEEKLY_BRANCH_REVENUE_SQL = with_valid(f"""
SELECT year, week_number, branch_id, city, transactions, total_units, total_revenue,
       {ratio_half_up('cents_total', 'transactions', 0)} / 100 AS avg_daily_revenue
FROM (
    SELECT strftime(sale_date, '%Y') AS year, strftime(sale_date, '%W') AS week_number, branch_id, city,
           count(*) AS transactions, CAST(sum(units_sold) AS BIGINT) AS total_units,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
           sum({cents('revenue')}) AS cents_total
    FROM valid GROUP BY 1, 2, 3, 4
) g
ORDER BY year, week_number, total_revenue DESC, branch_id, city
""")

TOP_PRODUCTS_SQL = with_valid(f"""
SELECT CAST(row_number() OVER (ORDER BY total_units_sold DESC, product_id, category) AS INTEGER) AS rank,
       product_id, category, total_units_sold, total_revenue, branches_sold_in,
       {ratio_half_up('total_units_sold', 'n', 2)} AS avg_daily_units
FROM (
    SELECT product_id, category, CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
           count(DISTINCT branch_id) AS branches_sold_in, count(*) AS n
    FROM valid GROUP BY product_id, category
) g
ORDER BY total_units_sold DESC, product_id, category
LIMIT 10
""")

LOW_STOCK_ROWS_SQL = with_valid(f"""
SELECT id, branch_id, city, product_id, category, stock_remaining, sale_date,
       CASE WHEN stock_remaining < 10 THEN 'CRITICAL' ELSE 'HIGH' END AS risk_level,
       {ratio_half_up('stock_remaining', 'units_sold', 1)} AS days_of_stock_left
FROM valid
WHERE stock_remaining < 25
ORDER BY stock_remaining, id
LIMIT 50
""")

MONTHLY_GROWTH_SQL = with_valid(f"""
SELECT branch_id, city, year, month, total_units, total_revenue, prev_month_revenue,
       {ratio_half_up(f"({cents('total_revenue')} - {cents('prev_month_revenue')}) * 100", cents('prev_month_revenue'), 2)}
           AS pct_change_vs_prev_month
FROM (
    SELECT *, lag(total_revenue) OVER (PARTITION BY branch_id ORDER BY year, month, city) AS prev_month_revenue
    FROM (
        SELECT branch_id, city, strftime(sale_date, '%Y') AS year, strftime(sale_date, '%m') AS month,
               CAST(sum(units_sold) AS BIGINT) AS total_units, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
        FROM valid GROUP BY 1, 2, 3, 4
    ) m
) w
ORDER BY branch_id, year, month, city
""")

BRANCH_CATEGORY_SHARE_SQL = with_valid(f"""
SELECT branch_id, city, category, total_units, total_revenue,
       {ratio_half_up('c * 100', 'sum(c) OVER (PARTITION BY branch_id)', 2)} AS revenue_pct_of_branch
FROM (
    SELECT branch_id, city, category, CAST(sum(units_sold) AS BIGINT) AS total_units,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue, sum({cents('revenue')}) AS c
    FROM valid GROUP BY 1, 2, 3
) g
ORDER BY branch_id, total_revenue DESC, category
""")

BRANCH_LEADERBOARD_SQL = with_valid(f"""
SELECT branch_id, city, total_transactions, total_units_sold, total_revenue,
       {ratio_half_up('c', 'total_transactions', 0)} / 100 AS avg_transaction_revenue,
       {ratio_half_up('total_units_sold', 'total_transactions', 2)} AS avg_units_per_transaction,
       {ratio_half_up('s', 'total_transactions', 1)} AS avg_stock_remaining,
       first_sale_date, last_sale_date,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM (
    SELECT branch_id, city, count(*) AS total_transactions, CAST(sum(units_sold) AS BIGINT) AS total_units_sold,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue, sum({cents('revenue')}) AS c,
           sum(stock_remaining) AS s, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
    FROM valid GROUP BY 1, 2
) g
ORDER BY total_revenue DESC, branch_id
""")

SALES_VELOCITY_SQL = with_valid(f"""
SELECT branch_id, city, sale_date, daily_units, daily_revenue,
       {ratio_half_up('sum(daily_units) OVER w', 'count(*) OVER w', 2)} AS rolling_7day_avg_units,
       {ratio_half_up('sum(c) OVER w', 'count(*) OVER w', 0)} / 100 AS rolling_7day_avg_revenue
FROM (
    SELECT branch_id, city, sale_date, CAST(sum(units_sold) AS BIGINT) AS daily_units,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS daily_revenue, sum({cents('revenue')}) AS c
    FROM valid GROUP BY 1, 2, 3
) d
WINDOW w AS (PARTITION BY branch_id ORDER BY sale_date, city ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY branch_id, sale_date, city
""")

LATEST_STOCK_ALERTS_SQL = with_valid("""
SELECT id, branch_id, city, product_id, category, stock_remaining, sale_date,
       CASE WHEN stock_remaining < 10 THEN 'CRITICAL' WHEN stock_remaining < 25 THEN 'HIGH'
            WHEN stock_remaining < 50 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM valid
WHERE sale_date = (SELECT max(sale_date) FROM valid)
""")

INGEST_TOTALS_SQL = with_valid("""
SELECT count(*) AS records, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue
FROM valid
""")

BRANCH_LOAD_SUMMARY_SQL = with_valid("""
SELECT branch_id, city, count(*) AS records, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, avg(stock_remaining) AS avg_stock
FROM valid GROUP BY branch_id, city
ORDER BY revenue DESC, branch_id, city
""")

CATEGORY_LOAD_SUMMARY_SQL = with_valid("""
SELECT category, count(*) AS records, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM valid GROUP BY category
ORDER BY revenue DESC, category
""")

DAILY_BRANCH_TOTALS_SQL = with_valid("""
SELECT branch_id, sale_date, count(*) AS lines, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM valid GROUP BY branch_id, sale_date
""")

WEEKLY_CATEGORY_TREND_SQL = with_valid("""
SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week_start, category,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM valid GROUP BY 1, 2
""")

REGION_SALES_REPORT_SQL = with_valid("""
SELECT CASE GROUPING(b.region, b.state, v.branch_id)
            WHEN 7 THEN 'chain' WHEN 3 THEN 'region' WHEN 1 THEN 'state' ELSE 'branch' END AS level,
       b.region, b.state, v.branch_id, count(DISTINCT v.branch_id) AS branches, count(*) AS lines,
       CAST(sum(units_sold) AS BIGINT) AS total_units, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM valid v LEFT JOIN branches b ON v.branch_id = b.branch_id
GROUP BY ROLLUP (b.region, b.state, v.branch_id)
""")

#: Looks up both months of each branch line by line.
COMPARABLE_BRANCH_GROWTH_SQL = with_valid("""
SELECT b.region, m.month_start, count(*) AS comparable_branches, CAST(sum(m.revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(m.prior) AS DECIMAL(18,2)) AS prior_year_revenue,
       CASE WHEN sum(m.prior) <> 0
            THEN (CAST(sum(m.revenue) AS DOUBLE) - CAST(sum(m.prior) AS DOUBLE)) / CAST(sum(m.prior) AS DOUBLE) * 100
       END AS growth_pct
FROM (
    SELECT branch_id, month_start, sum(revenue) AS revenue,
           (SELECT sum(p.revenue) FROM valid p WHERE p.branch_id = v.branch_id
            AND date_trunc('month', p.sale_date) = v.month_start - INTERVAL 1 YEAR) AS prior
    FROM (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month_start FROM valid) v
    GROUP BY branch_id, month_start
) m LEFT JOIN branches b ON b.branch_id = m.branch_id
WHERE m.prior IS NOT NULL AND (b.opened_on IS NULL OR b.opened_on <= m.month_start - INTERVAL 1 YEAR)
GROUP BY 1, 2
""")
