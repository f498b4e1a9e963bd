"""Independent SQL statements (DuckDB dialect) of the marts, for cross-checking."""

from shelfwise.sources.feed_sql import cents, ratio_half_even, with_valid

_ITEM_TOTALS = f"""items AS (
    SELECT branch_id, city, product_id, category, CAST(sum(units_sold) AS BIGINT) AS total_units,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue, count(DISTINCT sale_date) AS selling_days,
           arg_max(stock_remaining, (sale_date, id)) AS current_stock
    FROM valid GROUP BY 1, 2, 3, 4
)"""

_INVENTORY = f"""inventory AS (
    SELECT branch_id, city, product_id, category, total_units AS total_units_sold, total_revenue,
           {ratio_half_even('total_units', 'selling_days', 2)} AS avg_daily_units, current_stock
    FROM items
), risk AS (
    SELECT *, CASE WHEN current_stock / greatest(avg_daily_units, 0.1) < 3 THEN 'HIGH'
                   WHEN current_stock / greatest(avg_daily_units, 0.1) < 7 THEN 'MEDIUM'
                   ELSE 'LOW' END AS stock_out_risk
    FROM inventory
)"""

PRODUCT_VELOCITY_SQL = with_valid(f"""
SELECT branch_id, city, product_id, category, total_units, total_revenue, selling_days,
       {ratio_half_even('total_units', 'selling_days', 2)} AS avg_daily_units
FROM items
""", _ITEM_TOTALS)

LATEST_STOCK_SQL = with_valid("""
SELECT branch_id, city, product_id, category,
       max(sale_date) AS last_sale_date,
       arg_max(id, (sale_date, id)) AS last_id,
       arg_max(stock_remaining, (sale_date, id)) AS stock_remaining
FROM valid GROUP BY 1, 2, 3, 4
""")

INVENTORY_SUMMARY_SQL = with_valid("SELECT * FROM risk", _ITEM_TOTALS, _INVENTORY)

RISK_LEVEL_COUNTS_SQL = with_valid("""
SELECT l.stock_out_risk, CAST(coalesce(c.items, 0) AS BIGINT) AS items
FROM (VALUES ('HIGH', 1), ('MEDIUM', 2), ('LOW', 3)) l(stock_out_risk, o)
LEFT JOIN (SELECT stock_out_risk, count(*) AS items FROM risk GROUP BY 1) c USING (stock_out_risk)
ORDER BY l.o
""", _ITEM_TOTALS, _INVENTORY)

RESTOCK_PRIORITY_SQL = with_valid("""
SELECT branch_id, priority, city, product_id, category, current_stock, avg_daily_units, days_of_cover
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY branch_id ORDER BY days_of_cover, product_id, category, city)
                   AS INTEGER) AS priority
    FROM (SELECT *, current_stock / greatest(avg_daily_units, 0.1) AS days_of_cover FROM risk
          WHERE stock_out_risk = 'HIGH') h
) r
WHERE priority <= 10
""", _ITEM_TOTALS, _INVENTORY)

#: Compares every item in need with every other item of its product.
STOCK_TRANSFER_LIST_SQL = with_valid("""
SELECT branch_id, city, product_id, category, current_stock, donor_branch_id, donor_city, donor_stock
FROM (
    SELECT h.*, d.branch_id AS donor_branch_id, d.city AS donor_city, d.current_stock AS donor_stock,
           row_number() OVER (PARTITION BY h.branch_id, h.city, h.product_id, h.category
                              ORDER BY d.current_stock DESC NULLS LAST, d.branch_id, d.city, d.category) AS place
    FROM risk h LEFT JOIN risk d
      ON d.product_id = h.product_id AND d.branch_id <> h.branch_id AND d.stock_out_risk = 'LOW'
    WHERE h.stock_out_risk = 'HIGH'
) p
WHERE place = 1
""", _ITEM_TOTALS, _INVENTORY)

#: Compares every item in need with every item of its product that has units to spare.
STOCK_REBALANCING_PLAN_SQL = with_valid("""
SELECT n.product_id, n.branch_id AS to_branch_id, s.branch_id AS from_branch_id,
       CAST(least(n.upto, s.upto) - greatest(n.upto - n.units, s.upto - s.units) AS BIGINT) AS units
FROM placed n JOIN placed s USING (product_id)
WHERE n.needs AND NOT s.needs AND n.upto > s.upto - s.units AND s.upto > n.upto - n.units
UNION ALL
SELECT n.product_id, n.branch_id, NULL, CAST(least(n.units, n.upto - coalesce(t.spare, 0)) AS BIGINT)
FROM placed n LEFT JOIN (SELECT product_id, sum(units) AS spare FROM placed WHERE NOT needs GROUP BY 1) t USING (product_id)
WHERE n.needs AND n.upto > coalesce(t.spare, 0)
""", f"""stocked AS (
    SELECT branch_id, product_id, {ratio_half_even('sum(units_sold)', 'count(DISTINCT sale_date)', 2)} AS velocity,
           arg_max(stock_remaining, (sale_date, id)) AS stock
    FROM valid GROUP BY 1, 2
), gaps AS (
    SELECT branch_id, product_id, CAST(ceil(7 * greatest(velocity, 0.1)) AS BIGINT) - stock AS gap FROM stocked
), placed AS (
    SELECT branch_id, product_id, gap > 0 AS needs, abs(gap) AS units,
           sum(abs(gap)) OVER (PARTITION BY product_id, gap > 0 ORDER BY abs(gap) DESC, branch_id) AS upto
    FROM gaps WHERE gap <> 0
)""")

_WEEKLY = f"""weekly AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(week(sale_date) AS INTEGER) AS week_number,
           CAST(date_trunc('week', sale_date) AS DATE) AS week_start,
           CAST(date_trunc('week', sale_date) AS DATE) + 6 AS week_end,
           branch_id, city, category, CAST(sum(units_sold) AS BIGINT) AS total_units,
           CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
           {ratio_half_even('sum(stock_remaining)', 'count(*)', 1)} AS avg_stock,
           count(*) AS transaction_count
    FROM valid GROUP BY 1, 2, 3, 4, 5, 6, 7
)"""

WEEKLY_AGGREGATES_SQL = with_valid("SELECT * FROM weekly", _WEEKLY)

TOP_BRANCHES_WEEKLY_SQL = with_valid("""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, branch_id, city) AS INTEGER) AS rank,
       branch_id, city, total_revenue, total_units, weeks
FROM (
    SELECT branch_id, city, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
           CAST(sum(total_units) AS BIGINT) AS total_units, count(DISTINCT week_number) AS weeks
    FROM weekly GROUP BY 1, 2
) g
ORDER BY rank
""", _WEEKLY)

_MONTHLY = f"""metrics AS (
    SELECT branch_id, city, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           category, strftime(min(sale_date), '%B') AS month_name,
           CAST(sum(units_sold) AS BIGINT) AS total_units, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
           {ratio_half_even('sum(units_sold)', 'count(DISTINCT sale_date)', 2)} AS avg_daily_units,
           {ratio_half_even('sum(stock_remaining)', 'count(*)', 1)} AS avg_stock
    FROM valid GROUP BY 1, 2, 3, 4, 5
), peaks AS (
    SELECT branch_id, year, month, peak_day, peak_revenue FROM (
        SELECT branch_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
               sale_date AS peak_day, day_revenue AS peak_revenue,
               row_number() OVER (PARTITION BY branch_id, year(sale_date), month(sale_date)
                                  ORDER BY day_revenue DESC, sale_date) AS rn
        FROM (SELECT branch_id, sale_date, CAST(sum(revenue) AS DECIMAL(18,2)) AS day_revenue
              FROM valid GROUP BY 1, 2) d
    ) r WHERE rn = 1
)"""

MONTHLY_CATEGORY_METRICS_SQL = with_valid("SELECT * FROM metrics", _MONTHLY)

MONTHLY_PEAK_DAY_SQL = with_valid("SELECT * FROM peaks", _MONTHLY)

MONTHLY_AGGREGATES_SQL = with_valid("""
SELECT m.*, p.peak_day, p.peak_revenue
FROM metrics m LEFT JOIN peaks p USING (branch_id, year, month)
""", _MONTHLY)

CATEGORY_RANKING_SQL = with_valid(f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER) AS rank, category, revenue, units,
       CAST(CASE WHEN max(c) OVER () > 0 THEN (c * 30) // max(c) OVER () ELSE 0 END AS INTEGER) AS score
FROM (
    SELECT category, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units,
           CAST(sum({cents('revenue')}) AS HUGEINT) AS c
    FROM valid GROUP BY 1
) g
ORDER BY rank
""")

MONTH_END_STOCK_SQL = with_valid("""
SELECT v.branch_id, v.city, v.product_id, v.category, last_day(m.month) AS month_end,
       max(v.sale_date) AS last_sale_date,
       arg_max(v.stock_remaining, (v.sale_date, v.id)) AS stock_remaining
FROM (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month
      FROM generate_series((SELECT min(sale_date) FROM valid), (SELECT max(sale_date) FROM valid), INTERVAL 1 DAY) t(d)) m
JOIN valid v ON v.sale_date <= last_day(m.month)
GROUP BY v.branch_id, v.city, v.product_id, v.category, m.month
""")

STOCK_OUT_TREND_SQL = f"""
WITH ends AS ({MONTH_END_STOCK_SQL}), trend AS (
    SELECT month_end, count(*) AS items, count(*) FILTER (WHERE stock_remaining <= 0) AS out_of_stock,
           count(*) FILTER (WHERE stock_remaining < 10) AS critical_items,
           count(*) FILTER (WHERE stock_remaining < 10) / count(*) * 100 AS critical_pct
    FROM ends GROUP BY 1
)
SELECT t.*, CASE WHEN p.critical_pct <> 0 THEN (p.critical_pct - t.critical_pct) / p.critical_pct * 100 END AS reduction_pct
FROM trend t LEFT JOIN trend p
  ON date_trunc('month', p.month_end) = date_trunc('month', t.month_end) - INTERVAL 1 YEAR
"""
