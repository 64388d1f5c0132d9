"""DuckDB reference queries that give the tests the expected results of the ``warehouse``, ``upkeep``,
``screen_review`` and ``reports`` jobs for the default study."""

from closebell.operators.cleaning_sql import (
    FILLED_RETURNS,
    LABELLED_RETURNS,
    COMBINED_ROWS,
    SAMPLE_SYMBOLS,
    TRADING_DAYS,
)
from closebell.operators.corrections_sql import LATEST_MESSAGES
from closebell.operators.performance_sql import (
    ANNUAL_MEASURES,
    DRAWDOWN_CURVE,
    SNAP_TO_ZERO,
)

PERIOD_PRICES = f"""
SELECT DISTINCT symbol, trade_date, adj_close FROM ({COMBINED_ROWS})
WHERE symbol IS NOT NULL AND year(trade_date) BETWEEN 2015 AND 2020
"""

WAREHOUSE_CTES = f"""
pooled AS MATERIALIZED ({PERIOD_PRICES}),
quote_counts AS (
    SELECT ticker AS symbol, count(*) AS n_quotes, (SELECT count(*) FROM ({TRADING_DAYS})) AS n_days
    FROM eod_quotes
    WHERE ticker IS NOT NULL AND year(trade_date) BETWEEN 2015 AND 2020
    GROUP BY ticker
),
incomplete AS (SELECT symbol FROM quote_counts WHERE n_quotes < 0.99 * n_days),
linked_days AS MATERIALIZED (
    SELECT cal_date AS trade_date,
        (SELECT max(cal_date) FROM custom_calendar WHERE trading = 1 AND cal_date < own.cal_date)
            AS prev_date
    FROM custom_calendar own
),
linked_prices AS MATERIALIZED (SELECT * FROM pooled JOIN linked_days USING (trade_date)),
all_pairs AS MATERIALIZED (
    SELECT later.*, earlier.adj_close AS prev_adj_close,
        later.adj_close / nullif(earlier.adj_close, 0) - 1 AS ret
    FROM linked_prices later
    JOIN pooled earlier ON earlier.symbol = later.symbol AND earlier.trade_date = prev_date
),
complete_pairs AS (SELECT * FROM all_pairs ANTI JOIN incomplete USING (symbol)),
exclusions AS MATERIALIZED (
    SELECT symbol, 'More than 1% missing' AS reason FROM incomplete
    UNION
    SELECT symbol, 'Return higher than 100%' FROM complete_pairs WHERE ret > 1
),
prices AS (SELECT * FROM pooled ANTI JOIN exclusions USING (symbol)),
returns AS (SELECT symbol, trade_date, ret FROM all_pairs ANTI JOIN exclusions USING (symbol)),
export_days AS (
    SELECT cal_date AS trade_date FROM custom_calendar WHERE trading = 1
    UNION SELECT DATE '2014-12-31'
),
export_month_ends AS (
    SELECT max(cal_date) AS trade_date FROM custom_calendar WHERE trading = 1
    GROUP BY last_day(cal_date)
    UNION SELECT DATE '2014-12-31'
),
daily_export AS (
    SELECT symbol, trade_date, adj_close FROM export_days LEFT JOIN prices USING (trade_date)
),
monthly_export AS (
    SELECT symbol, trade_date, adj_close FROM export_month_ends LEFT JOIN prices USING (trade_date)
),
return_export AS (
    SELECT symbol, trade_date, ret FROM export_days LEFT JOIN returns USING (trade_date)
)
"""

EXCLUSION_LIST = f"WITH {WAREHOUSE_CTES} SELECT * FROM exclusions"
CLEAN_PRICES = f"WITH {WAREHOUSE_CTES} SELECT * FROM prices"
CALENDAR_RETURNS = f"WITH {WAREHOUSE_CTES} SELECT * FROM returns"
EXPORT_DAILY_PRICES = f"WITH {WAREHOUSE_CTES} SELECT * FROM daily_export"
EXPORT_MONTHLY_PRICES = f"WITH {WAREHOUSE_CTES} SELECT * FROM monthly_export"
EXPORT_DAILY_RETURNS = f"WITH {WAREHOUSE_CTES} SELECT * FROM return_export"

WAREHOUSE_SUMMARY = f"""
WITH {WAREHOUSE_CTES}
SELECT symbol, reason,
    (SELECT count(*) FROM prices WHERE symbol = own.symbol) AS price_rows,
    (SELECT count(*) FROM returns WHERE symbol = own.symbol) AS return_rows,
    (SELECT count(*) FROM daily_export WHERE symbol = own.symbol) AS daily_export_rows,
    (SELECT count(*) FROM monthly_export WHERE symbol = own.symbol) AS monthly_export_rows,
    (SELECT count(*) FROM return_export WHERE symbol = own.symbol) AS return_export_rows,
    (SELECT max(ret) FROM returns WHERE symbol = own.symbol) AS max_ret
FROM (SELECT DISTINCT symbol FROM pooled) own LEFT JOIN exclusions USING (symbol)
"""

EXPORT_SUMMARY = f"""
WITH {WAREHOUSE_CTES}
SELECT export_name, trade_date, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
    count(adj_close) AS n_values, min(adj_close) AS min_value, max(adj_close) AS max_value
FROM (
    SELECT 'daily_prices' AS export_name, * FROM daily_export
    UNION ALL SELECT 'monthly_prices', * FROM monthly_export
    UNION ALL SELECT 'daily_returns', * FROM return_export
)
GROUP BY export_name, trade_date
"""

SNAPSHOT_LOOKUP = f"""
WITH {WAREHOUSE_CTES},
wanted AS (
    SELECT 'BENCH' AS symbol
    UNION SELECT min(symbol) FROM exclusions WHERE reason = 'Return higher than 100%'
    UNION (
        SELECT symbol FROM portfolio_members SEMI JOIN prices USING (symbol)
        WHERE symbol NOT IN (SELECT symbol FROM eod_indices)
        GROUP BY symbol ORDER BY count(DISTINCT portfolio_id) DESC, symbol LIMIT 1
    )
)
SELECT snapshot_name, symbol,
    row_number() OVER (PARTITION BY snapshot_name, symbol ORDER BY trade_date, adj_close) AS place,
    trade_date, adj_close AS amount
FROM (SELECT 'prices' AS snapshot_name, * FROM prices UNION ALL SELECT 'returns', * FROM returns)
SEMI JOIN wanted USING (symbol)
"""

MANUAL_EXCLUSION_REFRESH = f"""
WITH {WAREHOUSE_CTES},
sources AS (
    SELECT symbol, 'screen' AS origin, reason, 1 AS precedence FROM exclusions
    UNION ALL SELECT ticker, 'hand', reason, 2 FROM prior_exclusions
    UNION ALL SELECT DISTINCT symbol, 'kept', NULL, 3 FROM prices
),
counted AS (
    SELECT symbol, origin, reason,
        (SELECT count(*) FROM prices WHERE symbol = own.symbol) AS old_price_rows,
        (SELECT count(*) FROM returns WHERE symbol = own.symbol) AS old_return_rows
    FROM sources own
    QUALIFY precedence = min(precedence) OVER (PARTITION BY symbol)
)
SELECT *, if(origin = 'kept', old_price_rows, 0) AS price_rows,
    if(origin = 'kept', old_return_rows, 0) AS return_rows
FROM counted
"""

SURVIVORSHIP_BIAS = f"""
WITH {WAREHOUSE_CTES},
known AS MATERIALIZED (
    SELECT test_year::INT AS test_year, symbol, trade_date, loaded_at,
        CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
    FROM (
        SELECT ticker AS symbol, trade_date, adj_close, loaded_at FROM eod_quotes
        WHERE loaded_at IS NOT NULL
        UNION ALL SELECT symbol, trade_date, adj_close, NULL FROM eod_indices
    ), range(2016, 2021) years(test_year)
    WHERE symbol IS NOT NULL AND year(trade_date) BETWEEN 2015 AND test_year - 1
        AND coalesce(year(loaded_at), 0) < test_year
),
known_prices AS MATERIALIZED (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM known JOIN linked_days USING (trade_date)
),
chosen AS (
    SELECT test_year, symbol FROM known GROUP BY test_year, symbol
    HAVING count(loaded_at) = 0 OR count(loaded_at) >=
        0.99 * (SELECT count(*) FROM ({TRADING_DAYS}) days WHERE year(days.trade_date) < test_year)
    EXCEPT
    SELECT test_year, symbol FROM known_prices later JOIN known_prices earlier USING (test_year, symbol)
    WHERE earlier.trade_date = later.prev_date AND later.adj_close / nullif(earlier.adj_close, 0) > 2
),
means AS (
    SELECT symbol, trade_date, avg(DISTINCT adj_close) AS price FROM ({COMBINED_ROWS})
    WHERE adj_close > 0 GROUP BY symbol, trade_date
),
yearly AS (
    SELECT test_year, symbol, reason AS later_reason,
        arg_max(price, trade_date) FILTER (year(trade_date) = test_year)
            / arg_max(price, trade_date) FILTER (year(trade_date) < test_year) - 1 AS year_return
    FROM chosen LEFT JOIN exclusions USING (symbol) LEFT JOIN means USING (symbol)
    GROUP BY test_year, symbol, reason
)
SELECT *, avg(year_return) OVER (PARTITION BY test_year) AS universe_return,
    avg(year_return) FILTER (later_reason IS NULL) OVER (PARTITION BY test_year) AS survivor_return
FROM yearly
"""

SNAPSHOT_REFRESH_AUDIT = f"""
WITH {WAREHOUSE_CTES},
symbols AS (
    SELECT symbol, symbol IN (SELECT symbol FROM exclusions) AS excluded, count(*) AS n_prices,
        (SELECT count(*) FROM all_pairs WHERE symbol = own.symbol) AS n_returns
    FROM pooled own ANTI JOIN incomplete USING (symbol)
    GROUP BY symbol
)
SELECT stage, symbol, excluded,
    CASE WHEN excluded AND stage >= 2 THEN 0 ELSE n_prices END AS price_rows,
    CASE WHEN excluded AND stage = 3 THEN 0 ELSE n_returns END AS return_rows
FROM (SELECT *, unnest([1, 2, 3]) AS stage FROM symbols)
"""

EXCLUSION_LIST_MERGE = f"""
SELECT symbol, reason, origin
FROM (
    SELECT ticker AS symbol, reason, 'prior' AS origin, 1 AS priority FROM prior_exclusions
    UNION ALL
    SELECT *, 'screen', 2 FROM ({EXCLUSION_LIST})
    UNION ALL
    SELECT symbol, 'More than 1% missing', 'index_screen', 3 FROM eod_indices
    WHERE year(trade_date) BETWEEN 2015 AND 2020
    GROUP BY symbol HAVING count(*) < 0.99 * (SELECT count(*) FROM ({TRADING_DAYS}))
)
QUALIFY priority = min(priority) OVER (PARTITION BY symbol)
"""

SYMBOL_STATUS = f"""
WITH {WAREHOUSE_CTES}
SELECT * FROM exclusions
FULL JOIN (SELECT symbol, count(*) AS n_prices FROM prices GROUP BY ALL) USING (symbol)
FULL JOIN (
    SELECT symbol, count(*) AS n_returns, avg(ret) AS avg_ret FROM returns GROUP BY ALL
) USING (symbol)
"""

CORRECTED_QUOTES = f"""
WITH winners AS MATERIALIZED ({LATEST_MESSAGES})
SELECT ticker, trade_date, adj_close FROM eod_quotes ANTI JOIN winners USING (ticker, trade_date)
UNION ALL
SELECT ticker, trade_date, adj_close FROM winners WHERE NOT withdrawn
"""

INCREMENTAL_WAREHOUSE_REFRESH = f"""
WITH winners AS ({LATEST_MESSAGES}), corrected_quotes AS MATERIALIZED ({CORRECTED_QUOTES})
SELECT ticker, old.reason AS old_reason, new.reason AS new_reason,
    coalesce(old.n_prices, 0) AS old_price_rows, coalesce(new.n_prices, 0) AS new_price_rows,
    coalesce(old.n_returns, 0) AS old_return_rows, coalesce(new.n_returns, 0) AS new_return_rows,
    new.avg_ret AS new_avg_ret
FROM (SELECT DISTINCT ticker FROM winners)
LEFT JOIN ({SYMBOL_STATUS}) old ON old.symbol = ticker
LEFT JOIN ({SYMBOL_STATUS.replace("eod_quotes", "corrected_quotes")}) new ON new.symbol = ticker
"""

STORED_SYMBOL_STATUS = f"""
WITH {WAREHOUSE_CTES}
SELECT symbol, exclusions.symbol IS NOT NULL AS excluded, reason,
    coalesce(price_rows, 0) AS price_rows, coalesce(return_rows, 0) AS return_rows,
    mean_price, mean_ret, max_ret
FROM (SELECT symbol, count(*) AS price_rows, avg(adj_close) AS mean_price FROM prices GROUP BY symbol)
LEFT JOIN (
    SELECT symbol, count(*) AS return_rows, avg(ret) AS mean_ret, max(ret) AS max_ret
    FROM returns GROUP BY symbol
) USING (symbol)
FULL JOIN exclusions USING (symbol)
"""

CATALOG_STAGES = f"""
WITH corrected_quotes AS MATERIALIZED ({CORRECTED_QUOTES}),
corrected AS MATERIALIZED (
    SELECT * EXCLUDE (mean_ret) FROM ({STORED_SYMBOL_STATUS.replace("eod_quotes", "corrected_quotes")})
),
by_hand AS (
    SELECT ticker AS symbol, reason FROM prior_exclusions
    WHERE ticker NOT IN (SELECT symbol FROM corrected WHERE excluded)
)
SELECT 1 AS stage, * EXCLUDE (mean_ret) FROM ({STORED_SYMBOL_STATUS})
UNION ALL SELECT 2, * FROM corrected
UNION ALL SELECT 3, * FROM corrected ANTI JOIN by_hand USING (symbol)
UNION ALL SELECT 3, symbol, true, reason, 0, 0, NULL, NULL FROM by_hand
"""

LIVE_PRICE_LOOKUP = f"""
SELECT * FROM ({PERIOD_PRICES})
WHERE symbol NOT IN (SELECT ticker FROM prior_exclusions)
    AND (symbol = 'BENCH' OR symbol IN (SELECT symbol FROM portfolio_members))
"""

RETURN_SUMMARY = f"WITH {WAREHOUSE_CTES}" + "UNION ALL".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(ret) AS n_returns,
        count(DISTINCT symbol) AS n_symbols, min(ret) AS min_ret, avg(ret) AS avg_ret,
        max(ret) AS max_ret
    FROM {table}
    """
    for stage, table in (
        ("before_screen", "complete_pairs"),
        ("after_screen", "returns"),
    )
)

RANKED_RETURNS = f"""
WITH {WAREHOUSE_CTES}
SELECT row_number() OVER (
    ORDER BY ret DESC NULLS FIRST, symbol, trade_date, adj_close NULLS LAST,
        prev_adj_close NULLS LAST
) AS place, *
FROM complete_pairs
"""

SCREEN_SENSITIVITY = f"""
WITH {WAREHOUSE_CTES},
symbols AS (
    SELECT *, (SELECT max(round(ret, 9)) FROM all_pairs WHERE symbol = own.symbol) AS max_ret
    FROM (SELECT DISTINCT symbol FROM pooled) own LEFT JOIN quote_counts USING (symbol)
),
trials AS (
    SELECT *, coalesce(100 * n_quotes < min_complete_pct * n_days, false) AS too_few
    FROM (VALUES (90), (95), (99), (100)) c(min_complete_pct)
    CROSS JOIN (VALUES (50), (100), (200), (500)) r(max_return_pct)
    LEFT JOIN symbols ON true
)
SELECT min_complete_pct, max_return_pct, count(*) FILTER (too_few) AS n_incomplete,
    count(*) FILTER (NOT too_few AND max_ret > max_return_pct / 100) AS n_outliers,
    count(symbol) - n_incomplete - n_outliers AS n_kept
FROM trials
GROUP BY min_complete_pct, max_return_pct
"""

RETURN_EXCLUSION_REVIEW = f"""
SELECT symbol, reason, count(ticker) AS n_quotes,
    min(adj_close) FILTER (isfinite(adj_close)) AS min_price,
    max(adj_close) FILTER (isfinite(adj_close)) AS max_price
FROM ({EXCLUSION_LIST_MERGE})
LEFT JOIN eod_quotes ON ticker = symbol AND year(trade_date) BETWEEN 2015 AND 2020
WHERE reason LIKE 'Return%'
GROUP BY symbol, reason
"""

RETURN_PATH_RECONCILIATION = f"""
WITH days AS (
    SELECT coalesce(c.symbol, f.symbol) AS name, count(c.symbol) > 0 AS in_c,
        count(f.symbol) > 0 AS in_f, count(c.ret) > 0 AS has_c, count(f.ret) > 0 AS has_f,
        bool_and(abs(c.ret - f.ret) <= 1e-9) AS agree
    FROM ({CALENDAR_RETURNS}) c
    FULL JOIN ({FILLED_RETURNS}) f ON c.symbol = f.symbol AND c.trade_date = f.trade_date
    GROUP BY name, coalesce(c.trade_date, f.trade_date)
)
SELECT name AS symbol, bool_or(in_c) AS in_calendar, bool_or(in_f) AS in_filled,
    count(*) FILTER (agree) AS agreeing_days, count(*) FILTER (NOT agree) AS differing_days,
    count(*) FILTER (has_c AND NOT has_f) AS calendar_only_days,
    count(*) FILTER (has_f AND NOT has_c) AS filled_only_days
FROM days
GROUP BY name
"""

SAMPLE_PERFORMANCE_SUMMARY = f"""
WITH drawn AS MATERIALIZED ({SAMPLE_SYMBOLS}),
deepest AS (SELECT symbol, min(drawdown) AS depth FROM ({DRAWDOWN_CURVE}) GROUP BY symbol)
SELECT {SNAP_TO_ZERO.format("symbol, sampled, n_obs")}
FROM (
    SELECT symbol, draw_no IS NOT NULL AS sampled, count(ret) AS n_obs, avg(ret) AS mean_ret,
        stddev_samp(ret) AS stdev, product(1 + ret) - 1 AS cum_return, {ANNUAL_MEASURES},
        CASE WHEN n_obs > 0 THEN depth END AS max_drawdown,
        CASE WHEN regr_sxx(ret, bench_ret) > 0 THEN regr_intercept(ret, bench_ret) END AS alpha,
        CASE WHEN regr_sxx(ret, bench_ret) > 0 THEN regr_slope(ret, bench_ret) END AS beta
    FROM ({LABELLED_RETURNS}) JOIN deepest USING (symbol) LEFT JOIN drawn USING (symbol)
    WHERE draw_no IS NOT NULL OR symbol = 'BENCH'
    GROUP BY symbol, draw_no, depth
)
"""
