"""Independent SQL statements (DuckDB dialect) of the features, codes and splits."""

from shelfwise.sources.feed_sql import with_valid

_CAL = """CAST(isodow(sale_date) - 1 AS INTEGER) AS day_of_week, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(day(sale_date) AS INTEGER) AS day_of_month, CAST(week(sale_date) AS INTEGER) AS week_number,
       CAST(CASE WHEN isodow(sale_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend"""

CALENDAR_FEATURES_SQL = with_valid(f"SELECT id, {_CAL} FROM valid")

_CODES = """codes AS (
    SELECT 'branch_id' AS field, branch_id AS value,
           CAST(row_number() OVER (ORDER BY branch_id) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT branch_id FROM valid) b
    UNION ALL
    SELECT 'category', category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER)
    FROM (SELECT DISTINCT category FROM valid) c
)"""

LABEL_ENCODE_SQL = with_valid("SELECT * FROM codes", _CODES)

LAG_FEATURES_SQL = with_valid("""
SELECT id, lag(units_sold, 7) OVER w AS lag_7_units, lag(units_sold, 14) OVER w AS lag_14_units
FROM valid WINDOW w AS (PARTITION BY branch_id, product_id ORDER BY sale_date, id)
""")

ROLLING_FEATURES_SQL = with_valid("""
SELECT id,
       avg(units_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7_mean,
       avg(units_sold) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_14_mean,
       coalesce(stddev_samp(units_sold) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS rolling_7_std
FROM valid WINDOW w AS (PARTITION BY branch_id, product_id ORDER BY sale_date, id)
""")


def _feature_rows(first: int, last: int, std_fill: bool) -> str:
    std = f"stddev_samp(units_sold) OVER (w ROWS BETWEEN {first} PRECEDING AND {last})"
    if std_fill:
        std = f"coalesce({std}, 0)"
    last14 = last
    first14 = first + 7
    return f"""feats AS (
    SELECT id, branch_id, product_id, category, sale_date, units_sold, {_CAL},
           lag(units_sold, 7) OVER w AS lag_7_units, lag(units_sold, 14) OVER w AS lag_14_units,
           avg(units_sold) OVER (w ROWS BETWEEN {first} PRECEDING AND {last}) AS rolling_7_mean,
           avg(units_sold) OVER (w ROWS BETWEEN {first14} PRECEDING AND {last14}) AS rolling_14_mean,
           {std} AS rolling_7_std
    FROM valid WINDOW w AS (PARTITION BY branch_id, product_id ORDER BY sale_date, id)
), ft AS (
    SELECT f.id, f.branch_id, f.product_id, f.sale_date, f.units_sold, f.day_of_week, f.month, f.day_of_month,
           f.week_number, f.is_weekend, b.code AS branch_encoded, c.code AS category_encoded,
           f.lag_7_units, f.lag_14_units, f.rolling_7_mean, f.rolling_14_mean, f.rolling_7_std
    FROM feats f
    JOIN codes b ON b.field = 'branch_id' AND b.value = f.branch_id
    JOIN codes c ON c.field = 'category' AND c.value = f.category
    WHERE f.lag_14_units IS NOT NULL
)"""


_FT = _feature_rows(6, "CURRENT ROW", True)
_FT_LEAK_FREE = _feature_rows(7, "1 PRECEDING", False)

FEATURE_TABLE_SQL = with_valid("SELECT * FROM ft", _CODES, _FT)

LEAK_FREE_FEATURES_SQL = with_valid("SELECT * FROM ft", _CODES, _FT_LEAK_FREE)

TRAIN_TEST_SPLIT_SQL = with_valid("""
SELECT id, CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2 AS is_test
FROM ft
""", _CODES, _FT)

CHRONOLOGICAL_SPLIT_SQL = with_valid("""
SELECT id, sale_date, coalesce(sale_date >= (SELECT min(sale_date) FROM cum WHERE before >= total * 0.8), false)
           AS is_test
FROM ft
""", _CODES, _FT, """per_day AS (SELECT sale_date, count(*) AS n FROM ft GROUP BY 1),
cum AS (
    SELECT sale_date, coalesce(sum(n) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS before,
           sum(n) OVER () AS total
    FROM per_day
)""")
