"""DuckDB SQL stating what some jobs return, used to test them.

Each query reads the input tables as DuckDB views named like the files
(``fact_transactions``, ``dim_time``, ``txn_messages``, ...). Types are cast
explicitly because DuckDB widens integer and decimal results differently
from Spark, and means are computed exactly (rounded half up to 8 places)
because DuckDB divides decimals in floating point.
"""

from __future__ import annotations


def exact_mean(total: str, count: str) -> str:
    """SQL for total/count rounded half away from zero to 8 places, exact."""
    s = f"CAST({total} * 10000 AS HUGEINT)"
    q = f"(sign({s}) * ((abs({s}) * 20000 + {count}) // (2 * {count})))"
    return (f"CAST(CASE WHEN {q} < 0 THEN '-' ELSE '' END || CAST(abs({q}) // 100000000 AS VARCHAR) || '.' || "
            f"lpad(CAST(abs({q}) % 100000000 AS VARCHAR), 8, '0') AS DECIMAL(23,8))")


def _timed(calendar: bool) -> str:
    if calendar:
        return ("(SELECT ft.*, dt.year AS y, dt.month AS m, dt.day AS d, dt.hour AS h, dt.is_weekend AS wk "
                "FROM fact_transactions ft JOIN dim_time dt ON ft.transaction_time = dt.timestamp)")
    return ("(SELECT ft.*, year(transaction_time) AS y, month(transaction_time) AS m, day(transaction_time) AS d, "
            "hour(transaction_time) AS h, isodow(transaction_time) >= 6 AS wk FROM fact_transactions ft)")


def daily_volume_sql(calendar: bool) -> str:
    return f"""
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, CAST(d AS INT) AS day,
       CAST(COUNT(transaction_id) AS BIGINT) AS num_transactions,
       CAST(SUM(amount) AS DECIMAL(29,4)) AS total_amount, currency, transaction_type
FROM {_timed(calendar)} t WHERE status = 'COMPLETED'
GROUP BY y, m, d, currency, transaction_type ORDER BY 1, 2, 3"""


def category_sql(calendar: bool) -> str:
    return f"""
SELECT COALESCE(category, 'UNCATEGORIZED') AS category, CAST(COUNT(transaction_id) AS BIGINT) AS num_transactions,
       CAST(SUM(amount) AS DECIMAL(29,4)) AS total_amount, {exact_mean('SUM(amount)', 'COUNT(amount)')} AS avg_amount,
       CAST(MIN(amount) AS DECIMAL(19,4)) AS min_amount, CAST(MAX(amount) AS DECIMAL(19,4)) AS max_amount,
       CAST(y AS INT) AS year, CAST(m AS INT) AS month
FROM {_timed(calendar)} t WHERE status = 'COMPLETED'
GROUP BY COALESCE(category, 'UNCATEGORIZED'), y, m ORDER BY year, month, total_amount DESC"""


def hourly_sql(calendar: bool) -> str:
    return f"""
SELECT CAST(h AS INT) AS hour, CAST(COUNT(transaction_id) AS BIGINT) AS num_transactions,
       CAST(SUM(amount) AS DECIMAL(29,4)) AS total_amount,
       {exact_mean('SUM(amount)', 'COUNT(amount)')} AS avg_transaction_size, wk AS is_weekend
FROM {_timed(calendar)} t WHERE status = 'COMPLETED' GROUP BY h, wk ORDER BY hour"""


def flagged_sql(calendar: bool) -> str:
    return f"""
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month, CAST(d AS INT) AS day,
       CAST(COUNT(transaction_id) AS BIGINT) AS flagged_count,
       CAST(SUM(amount) AS DECIMAL(29,4)) AS flagged_amount, transaction_type
FROM {_timed(calendar)} t WHERE is_flagged = TRUE
GROUP BY y, m, d, transaction_type ORDER BY 1, 2, 3"""


CALENDAR_INTEGRITY_DUCKDB = """
SELECT 'fact_without_time' AS kind, transaction_id, CAST(NULL AS BIGINT) AS time_id, transaction_time AS time
FROM fact_transactions f WHERE NOT EXISTS (SELECT 1 FROM dim_time d WHERE d.timestamp = f.transaction_time)
UNION ALL
SELECT 'orphan_time', CAST(NULL AS VARCHAR), time_id, timestamp FROM dim_time d
WHERE d.timestamp IS NULL OR NOT EXISTS (SELECT 1 FROM fact_transactions f WHERE f.transaction_time = d.timestamp)"""

DIM_TIME_REBUILD_DUCKDB = """
SELECT CAST(epoch_us(t) AS BIGINT) AS time_id, t AS timestamp, CAST(hour(t) AS INT) AS hour, CAST(day(t) AS INT) AS day,
       CAST(month(t) AS INT) AS month, CAST(year(t) AS INT) AS year, CAST(isodow(t) - 1 AS INT) AS day_of_week,
       CAST(weekofyear(t) AS INT) AS week_of_year, isodow(t) >= 6 AS is_weekend, CAST(quarter(t) AS INT) AS quarter
FROM (SELECT DISTINCT transaction_time AS t FROM fact_transactions WHERE transaction_time IS NOT NULL)"""

TOP_MERCHANTS_DUCKDB = """
SELECT CAST(row_number() OVER (ORDER BY num_transactions DESC, merchant_id) AS INT) AS rank, *
FROM (SELECT merchant_id, CAST(COUNT(*) AS BIGINT) AS num_transactions, CAST(SUM(amount) AS DECIMAL(29,4)) AS total_amount,
             CAST(COUNT(DISTINCT user_id) AS BIGINT) AS distinct_users
      FROM fact_transactions WHERE status = 'COMPLETED' AND merchant_id IS NOT NULL GROUP BY merchant_id)
ORDER BY num_transactions DESC, merchant_id LIMIT 20"""

OFFSET_GAPS_DUCKDB = """
SELECT topic, partition, CAST(COUNT(DISTINCT "offset") AS BIGINT) AS messages, MIN("offset") AS min_offset,
       MAX("offset") AS max_offset,
       CAST(MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS BIGINT) AS missing,
       CAST(COUNT(*) - COUNT(DISTINCT "offset") AS BIGINT) AS repeated_rows
FROM (SELECT topic, partition, "offset" FROM txn_messages UNION ALL SELECT topic, partition, "offset" FROM activity_messages)
GROUP BY topic, partition"""

TOPIC_SCAN_DUCKDB = """
SELECT DISTINCT topic, partition, "offset", timestamp, value FROM txn_messages WHERE topic = 'wallet.transactions'"""

BATCH_LIMIT_DUCKDB = """
SELECT partition, "offset", value FROM (SELECT DISTINCT topic, partition, "offset", value FROM txn_messages)
ORDER BY "offset", partition LIMIT 1000"""

REFLAG_WAREHOUSE_DUCKDB = """
SELECT * REPLACE ((amount > 10000 OR (transaction_type = 'INTERNATIONAL' AND amount > 5000)) AS is_flagged)
FROM fact_transactions"""

FACT_TABLE_BY_DATE_DUCKDB = """
SELECT *, CAST(transaction_time AS DATE) AS transaction_date FROM fact_transactions"""

DUCKDB_SQL = {
    "daily_transaction_volume": daily_volume_sql(True),
    "daily_volume_derived_calendar": daily_volume_sql(False),
    "category_analysis": category_sql(True),
    "category_derived_calendar": category_sql(False),
    "hourly_patterns": hourly_sql(True),
    "hourly_derived_calendar": hourly_sql(False),
    "flagged_transactions": flagged_sql(True),
    "flagged_derived_calendar": flagged_sql(False),
    "calendar_integrity": CALENDAR_INTEGRITY_DUCKDB,
    "dim_time_rebuild": DIM_TIME_REBUILD_DUCKDB,
    "top_merchants": TOP_MERCHANTS_DUCKDB,
    "offset_gaps": OFFSET_GAPS_DUCKDB,
    "topic_scan": TOPIC_SCAN_DUCKDB,
    "batch_limit": BATCH_LIMIT_DUCKDB,
    "reflag_warehouse": REFLAG_WAREHOUSE_DUCKDB,
    "fact_table_by_date": FACT_TABLE_BY_DATE_DUCKDB,
}
