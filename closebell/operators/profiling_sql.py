"""DuckDB reference queries used to test the ``profiling`` jobs with the default study."""

from closebell.operators.cleaning_sql import MONTH_ENDS, COMBINED_ROWS, TRADING_DAYS

DISTINCT_PRICES = f"""
SELECT DISTINCT symbol, trade_date, adj_close FROM ({COMBINED_ROWS})
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
"""

SOURCE_PROFILE = f"""
WITH sourced AS MATERIALIZED (
    {COMBINED_ROWS}
    UNION ALL
    SELECT DISTINCT 'combined', symbol, trade_date, adj_close FROM ({COMBINED_ROWS})
)
""" + "UNION ALL".join(
    f"""
    SELECT '{source}' AS source, '{scope}' AS scope, count(*) AS n_rows,
        count(*) - count(adj_close) AS n_missing, count(DISTINCT symbol) AS n_symbols,
        count(DISTINCT trade_date) AS n_dates, min(trade_date) AS first_date,
        max(trade_date) AS last_date
    FROM sourced WHERE source = '{source}' AND {condition}
    """
    for source in ("quotes", "indices", "combined")
    for scope, condition in (
        ("all", "true"),
        ("period", "year(trade_date) BETWEEN 2015 AND 2020"),
    )
)

YEARLY_COVERAGE = """
SELECT year(trade_date)::INT AS y, count(*) AS n_rows, count(*) // 252 AS full_series
FROM eod_quotes WHERE trade_date IS NOT NULL GROUP BY ALL
"""

TICKER_COMPLETENESS = f"""
SELECT *, price_count / nullif(trading_days, 0) AS pct_complete,
    price_count >= 0.99 * trading_days AS complete
FROM (
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
        count(*) AS price_count, (SELECT count(*) FROM ({TRADING_DAYS})) AS trading_days
    FROM eod_quotes
    WHERE ticker IS NOT NULL AND year(trade_date) BETWEEN 2015 AND 2020
    GROUP BY ticker
)
"""

QUOTE_CONSTRAINT_CHECK = """
WITH keys AS (SELECT ticker, trade_date, count(*) AS n_rows FROM eod_quotes GROUP BY ALL)
SELECT 'null_ticker' AS broken_rule, * FROM keys WHERE ticker IS NULL
UNION ALL SELECT 'null_date', * FROM keys WHERE trade_date IS NULL
UNION ALL SELECT 'ticker_too_long', * FROM keys WHERE length(ticker) > 16
UNION ALL SELECT 'duplicate_key', * FROM keys
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND n_rows > 1
"""

TICKER_VARIANTS = r"""
SELECT ticker, n_rows, first(ticker) OVER spellings AS usual_ticker,
    first(n_rows) OVER spellings AS usual_rows, n_rows < 0.1 * usual_rows AS likely_stray
FROM (SELECT ticker, count(*) AS n_rows FROM eod_quotes WHERE ticker IS NOT NULL GROUP BY ticker)
WINDOW spellings AS (
    PARTITION BY upper(regexp_replace(ticker, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
    ORDER BY n_rows DESC, ticker
)
QUALIFY ticker <> usual_ticker
"""

CONFLICTING_PRICES = f"""
SELECT symbol, trade_date, count(*) AS n_rows,
    count(DISTINCT adj_close) + (count(adj_close) < count(*))::INT AS n_versions,
    min(adj_close) AS min_price, max(adj_close) AS max_price,
    CASE WHEN count(adj_close) = count(*) THEN avg(DISTINCT adj_close) END AS mean_price
FROM ({COMBINED_ROWS})
WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
GROUP BY symbol, trade_date
HAVING n_versions > 1
"""

SERIES_HEAD_TAIL = f"""
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS n,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date, adj_close NULLS LAST) AS i
    FROM ({DISTINCT_PRICES})
)
SELECT symbol, 'head' AS side, i::INT AS place, trade_date, adj_close FROM numbered WHERE i <= 6
UNION ALL
SELECT symbol, 'tail', (n - i + 1)::INT, trade_date, adj_close FROM numbered WHERE n - i < 6
"""

PRICE_GAP_RUNS = f"""
WITH days AS ({TRADING_DAYS}),
priced AS (
    SELECT DISTINCT ticker, trade_date, true AS priced
    FROM eod_quotes JOIN days USING (trade_date)
    WHERE ticker IS NOT NULL AND isfinite(adj_close)
),
grid AS (
    SELECT *, count(priced) OVER (PARTITION BY ticker ORDER BY trade_date) AS run
    FROM (SELECT DISTINCT ticker FROM priced)
    CROSS JOIN days
    LEFT JOIN priced p USING (ticker, trade_date)
),
gaps AS (
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days
    FROM grid WHERE priced IS NULL GROUP BY ticker, run
)
SELECT *, n_days <= 3 AND kind <> 'leading' AS fillable
FROM (
    SELECT *, CASE WHEN first_date = (SELECT min(trade_date) FROM days) THEN 'leading'
        WHEN last_date = (SELECT max(trade_date) FROM days) THEN 'trailing' ELSE 'inner' END AS kind
    FROM gaps
)
"""

DAILY_FEED_HEALTH = """
SELECT coalesce(cal_date, q.trade_date) AS trade_date,
    CASE WHEN trading = 1 THEN 'trading' WHEN cal_date IS NULL THEN 'unlisted' ELSE 'closed' END
        AS day_kind,
    count(loaded_at) AS n_rows, count(DISTINCT ticker) AS n_tickers,
    count(ticker) - count(DISTINCT ticker) AS n_repeats,
    count(loaded_at) - count(*) FILTER (isfinite(adj_close)) AS n_missing,
    count(*) FILTER (loaded_at::DATE > q.trade_date) AS n_late,
    max(loaded_at::DATE - q.trade_date)::INT AS max_delay_days
FROM custom_calendar
FULL JOIN (SELECT * FROM eod_quotes WHERE trade_date IS NOT NULL) q ON cal_date = q.trade_date
GROUP BY 1, 2
"""

MONTHLY_PRICE_STATS = f"""
SELECT symbol, year(trade_date)::INT AS y, month(trade_date)::INT AS m,
    count(adj_close) AS n_prices, min(adj_close) AS min_adj_close, avg(adj_close) AS avg_adj_close,
    max(adj_close) AS max_adj_close, stddev_samp(adj_close) AS std_adj_close
FROM ({DISTINCT_PRICES})
WHERE year(trade_date) BETWEEN 2015 AND 2020
    AND trade_date IN (SELECT cal_date FROM custom_calendar)
GROUP BY ALL
"""

MONTH_END_PRICES = (
    f"SELECT * FROM ({DISTINCT_PRICES}) WHERE trade_date IN ({MONTH_ENDS})"
)
