"""DuckDB reference queries used to test the ``repairs`` jobs with the default study."""

from closebell.operators.cleaning_sql import DAILY_STAGES

OUTLIER_DIAGNOSIS = f"""
WITH {DAILY_STAGES},
seen AS (
    SELECT *, row_number() OVER in_order AS place, lag(adj_close) OVER in_order AS prev_adj_close
    FROM filled LEFT JOIN returns USING (symbol, trade_date)
    WHERE observed
    WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
),
neighbours AS (
    SELECT jump.*, other.place - jump.place AS distance,
        other.adj_close / jump.prev_adj_close BETWEEN 0.75 AND 1.25 AS at_old,
        other.adj_close / jump.adj_close BETWEEN 0.75 AND 1.25 AS at_new
    FROM seen jump JOIN seen other USING (symbol)
    WHERE jump.ret > 1 AND distance BETWEEN -5 AND 4
)
SELECT symbol, trade_date, prev_adj_close, adj_close, ret,
    CASE WHEN bool_or(at_old) FILTER (distance > 0) THEN 'spike'
        WHEN bool_or(at_new) FILTER (distance < -1) THEN 'rebound'
        WHEN bool_and(at_old) FILTER (distance < -1) AND bool_and(at_new) FILTER (distance > 0)
            AND abs(ret - round(ret)) <= 0.3 THEN 'reverse_split'
        ELSE 'unexplained' END AS cause
FROM neighbours
GROUP BY symbol, trade_date, prev_adj_close, adj_close, ret
"""

SPLIT_AUDIT = f"""
WITH {DAILY_STAGES},
notices AS (
    SELECT ticker, ex_date, action_id, split_factor FROM corporate_actions
    WHERE ticker IS NOT NULL AND ex_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY announced_at DESC, action_id DESC) = 1
),
seen AS (
    SELECT symbol AS ticker, trade_date, avg(adj_close) AS price FROM fetched JOIN days USING (trade_date)
    GROUP BY symbol, trade_date
    HAVING count(adj_close) = count(*) AND price > 0
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY trade_date)
        - count(*) FILTER (trade_date < ex_date) OVER (PARTITION BY action_id) AS place
    FROM notices LEFT JOIN seen USING (ticker)
    WHERE isfinite(split_factor) AND split_factor > 0 AND split_factor <> 1
)
SELECT ticker, ex_date, action_id, split_factor, max(trade_date) FILTER (place = 1) AS first_date,
    max(price) FILTER (place = 1) / max(price) FILTER (place = 0) AS price_step,
    median(price) FILTER (place BETWEEN 1 AND 5) / median(price) FILTER (place BETWEEN -4 AND 0)
        AS level_step,
    CASE WHEN price_step IS NULL THEN 'unchecked'
        WHEN least(log(split_factor, price_step), log(split_factor, level_step)) > 0.5
            AND abs(ln(price_step / split_factor)) < 0.2 THEN 'unadjusted'
        ELSE 'not_shown' END AS verdict
FROM placed
GROUP BY ticker, ex_date, action_id, split_factor
"""
