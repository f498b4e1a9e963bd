"""Independent SQL statements (DuckDB dialect) of the feed checks."""

from shelfwise.sources.feed_sql import DATE_OK, REQUIRED_NOT_NULL, with_valid

MASTER_DATA_AUDIT_SQL = with_valid("""
SELECT issue, code, sent_value, listed_value, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM (
    SELECT CASE WHEN b.branch_id IS NULL THEN 'unknown branch' WHEN v.city <> b.city THEN 'city mismatch' END AS issue,
           v.branch_id AS code, v.city AS sent_value, b.city AS listed_value, v.revenue, v.sale_date
    FROM valid v LEFT JOIN branches b ON b.branch_id = v.branch_id
    UNION ALL
    SELECT CASE WHEN p.product_id IS NULL THEN 'unknown product' WHEN v.category <> p.category THEN 'category mismatch' END,
           v.product_id, v.category, p.category, v.revenue, v.sale_date
    FROM valid v LEFT JOIN products p ON p.product_id = v.product_id
) a
WHERE issue IS NOT NULL
GROUP BY 1, 2, 3, 4
""")

#: Lists every day from a branch's first sale to the end of the data and numbers the missing ones in runs.
BRANCH_FEED_COMPLETENESS_SQL = with_valid("""
SELECT e.branch_id, s.first_sale_date, s.last_sale_date, coalesce(s.days_sent, 0) AS days_sent,
       CASE WHEN s.days_sent > 0 THEN coalesce(m.missing_days, 0) END AS missing_days,
       CASE WHEN s.days_sent > 0 THEN coalesce(m.longest_gap, 0) END AS longest_gap,
       (SELECT max(sale_date) FROM valid) - s.last_sale_date AS silent_days
FROM (SELECT branch_id FROM branches UNION SELECT branch_id FROM valid) e
LEFT JOIN (SELECT branch_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
                  count(DISTINCT sale_date) AS days_sent FROM valid GROUP BY 1) s ON s.branch_id = e.branch_id
LEFT JOIN (SELECT branch_id, CAST(sum(n) AS BIGINT) AS missing_days, max(n) AS longest_gap
           FROM (SELECT branch_id, run, count(*) AS n FROM runs GROUP BY 1, 2) r GROUP BY 1) m ON m.branch_id = e.branch_id
""", """runs AS (
    SELECT branch_id, d - CAST(row_number() OVER (PARTITION BY branch_id ORDER BY d) AS INTEGER) AS run
    FROM (SELECT f.branch_id, CAST(t.d AS DATE) AS d
          FROM (SELECT branch_id, min(sale_date) AS start FROM valid GROUP BY 1) f,
               generate_series(f.start, (SELECT max(sale_date) FROM valid), INTERVAL 1 DAY) t(d)) days
    WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.branch_id = days.branch_id AND v.sale_date = days.d)
)""")

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH dated AS (
    SELECT DISTINCT id, branch_id, CAST(revenue AS DECIMAL(18,2)) AS revenue,
           CAST(date_trunc('month', CAST(sale_date AS DATE)) AS DATE) AS month_start, created_at,
           CAST(date_trunc('month', CAST(sale_date AS DATE)) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS TIMESTAMP) AS closes
    FROM branch_sales WHERE {REQUIRED_NOT_NULL} AND {DATE_OK}
), months AS (
    SELECT branch_id, month_start,
           coalesce(sum(revenue) FILTER (WHERE timezone('UTC', created_at) < closes), 0) AS closed_revenue,
           count(*) FILTER (WHERE timezone('UTC', created_at) >= closes) AS late_lines,
           coalesce(sum(revenue) FILTER (WHERE timezone('UTC', created_at) >= closes), 0) AS late_revenue,
           coalesce(sum(revenue) FILTER (WHERE created_at IS NULL), 0) AS undated_revenue
    FROM dated GROUP BY 1, 2
)
SELECT *, CASE WHEN closed_revenue <> 0 THEN CAST(late_revenue AS DOUBLE) / CAST(closed_revenue AS DOUBLE) * 100 END
          AS restated_pct
FROM months
"""
