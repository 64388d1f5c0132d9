"""DuckDB reference queries used to test the ``cleaning`` jobs with the default study."""

COMBINED_ROWS = """
SELECT source, symbol, trade_date, CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
FROM (
    SELECT 'quotes' AS source, ticker AS symbol, trade_date, adj_close FROM eod_quotes
    UNION ALL
    SELECT 'indices', symbol, trade_date, adj_close FROM eod_indices
)
"""

TRADING_DAYS = """
SELECT cal_date AS trade_date FROM custom_calendar
WHERE trading = 1 AND year(cal_date) BETWEEN 2015 AND 2020
"""

MONTH_ENDS = f"""
SELECT max(trade_date) AS trade_date FROM ({TRADING_DAYS}) GROUP BY last_day(trade_date)
"""

STAGES_TEMPLATE = """
days AS ({days} UNION ALL SELECT DATE '2014-12-31'),
fetched AS MATERIALIZED (
    SELECT DISTINCT symbol, trade_date, adj_close FROM ({rows})
    WHERE symbol IS NOT NULL AND trade_date {dates}
    UNION ALL
    SELECT 'BENCH', DATE '2014-12-31', 1000
),
complete AS (
    SELECT * FROM fetched
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 0.99 * (SELECT count(*) - 1 FROM days)
),
aligned AS (
    SELECT symbol, trade_date,
        CASE WHEN count(adj_close) = count(*) THEN avg(adj_close) END AS adj_close
    FROM (SELECT DISTINCT symbol FROM complete)
    CROSS JOIN days
    LEFT JOIN complete USING (symbol, trade_date)
    GROUP BY symbol, trade_date
),
runs AS (
    SELECT *, count(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS run FROM aligned
),
filled AS (
    SELECT symbol, trade_date, adj_close IS NOT NULL AS observed,
        CASE WHEN count(*) OVER own_run <= 4 THEN max(adj_close) OVER own_run ELSE adj_close END
            AS adj_close
    FROM runs
    WINDOW own_run AS (PARTITION BY symbol, run)
),
returns AS (
    SELECT symbol, trade_date, adj_close / nullif(lag(adj_close) OVER in_order, 0) - 1 AS ret
    FROM filled
    WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY row_number() OVER in_order > 1
),
screened AS (
    SELECT * FROM returns WHERE symbol NOT IN (SELECT symbol FROM returns WHERE ret > 1)
)
"""
DAILY_STAGES = STAGES_TEMPLATE.format(
    days=TRADING_DAYS,
    rows=COMBINED_ROWS,
    dates="BETWEEN DATE '2014-12-31' AND DATE '2020-12-31'",
)
MONTHLY_STAGES = STAGES_TEMPLATE.format(
    days=MONTH_ENDS, rows=COMBINED_ROWS, dates="IN (SELECT trade_date FROM days)"
)

FILLED_RETURNS = f"WITH {DAILY_STAGES} SELECT * FROM screened"

MONTHLY_RETURNS = f"WITH {MONTHLY_STAGES} SELECT * FROM screened"

# Filled returns with the same-day benchmark return and a holdout flag.
LABELLED_RETURNS = f"""
SELECT *, max(ret) FILTER (symbol = 'BENCH') OVER (PARTITION BY trade_date) AS bench_ret,
    dense_rank() OVER (ORDER BY trade_date DESC) <= 253 AS held_out
FROM ({FILLED_RETURNS})
"""

FILLED_PRICE_PANEL = f"""
WITH {DAILY_STAGES}
SELECT symbol, trade_date, adj_close,
    CASE WHEN observed THEN 'observed' WHEN adj_close IS NULL THEN 'missing' ELSE 'filled' END
        AS origin
FROM filled
"""

MAX_RETURN_SCREEN = f"""
WITH {DAILY_STAGES}
SELECT symbol, count(ret) AS n_returns, max(ret) AS max_ret,
    count(*) FILTER (ret > 1) AS n_over_limit, min(trade_date) FILTER (ret > 1) AS first_over_date,
    n_over_limit = 0 AS kept
FROM (SELECT DISTINCT symbol FROM complete) LEFT JOIN returns USING (symbol)
GROUP BY symbol
"""

STALE_PRICE_RUNS = f"""
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
    last_date = final_date AS ongoing
FROM (
    SELECT *, max(trade_date) OVER () AS final_date,
        count(*) FILTER (ret IS DISTINCT FROM 0) OVER (PARTITION BY symbol ORDER BY trade_date) AS run
    FROM ({FILLED_RETURNS})
)
WHERE ret = 0
GROUP BY symbol, run, final_date
HAVING n_days >= 5
"""

CLEANING_FUNNEL = f"WITH {DAILY_STAGES}" + "UNION ALL".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(*) - count({value_col}) AS n_missing,
        count(DISTINCT symbol) AS n_symbols, count(DISTINCT trade_date) AS n_dates
    FROM {stage}
    """
    for stage, value_col in (
        ("fetched", "adj_close"),
        ("complete", "adj_close"),
        ("aligned", "adj_close"),
        ("filled", "adj_close"),
        ("returns", "ret"),
        ("screened", "ret"),
    )
)

SAMPLE_SYMBOLS = f"""
SELECT symbol, (row_number() OVER (ORDER BY ticket, symbol))::INT AS draw_no, ticket
FROM (SELECT symbol, md5('100:' || symbol) AS ticket FROM ({FILLED_RETURNS}) GROUP BY symbol)
QUALIFY draw_no <= 12
"""

TRAIN_TEST_SPLIT = f"""
SELECT symbol, CASE WHEN held_out THEN 'test' ELSE 'train' END AS side,
    min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
    count(ret) AS n_obs, avg(ret) AS mean_ret
FROM ({LABELLED_RETURNS})
GROUP BY ALL
"""
