"""DuckDB reference queries used by the tests to verify this package's jobs for the default study."""

from closebell.operators.cleaning_sql import (
    DAILY_STAGES,
    FILLED_PRICE_PANEL,
    FILLED_RETURNS,
)

MARKET_CALENDARS = """
WITH days AS (
    SELECT market, cal_date, (isodow(cal_date) <= 5 AND NOT EXISTS (
        SELECT * FROM market_holidays WHERE market = own.market AND holiday_date = cal_date
    ))::SMALLINT AS trading
    FROM (
        SELECT market, unnest(range(DATE '2014-12-31', DATE '2021-01-01', INTERVAL 1 DAY))::DATE
            AS cal_date
        FROM (SELECT DISTINCT market FROM market_holidays WHERE market IS NOT NULL)
    ) own
),
open_days AS (SELECT market, cal_date FROM days WHERE trading = 1)
SELECT own.market, own.cal_date, year(own.cal_date)::INT AS y, month(own.cal_date)::INT AS m,
    day(own.cal_date)::INT AS d, strftime(own.cal_date, '%a') AS dow, trading,
    ((own.market, own.cal_date) IN (
        SELECT market, max(cal_date) FROM open_days GROUP BY market, last_day(cal_date)
    ))::SMALLINT AS eom,
    earlier.cal_date AS prev_trading_day
FROM days own
ASOF LEFT JOIN open_days earlier ON own.market = earlier.market AND own.cal_date > earlier.cal_date
"""

CLASSIFIED_LINES = r"""
WITH split AS (
    SELECT *, line_no = 1 OR trim(line_text, ', ') = '' AS skipped,
        regexp_extract_all(line_text || ',', '( *"[^"]*" *|[^",]*),', 1) AS raw_fields
    FROM index_file_lines
),
unquoted AS (SELECT *, [trim(field, ' "') FOR field IN raw_fields] AS fields FROM split),
typed AS (
    SELECT *,
        CASE WHEN fields[1] SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_strptime(fields[1], '%Y-%m-%d')
            WHEN fields[1] SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(fields[1], '%m/%d/%Y')
        END::DATE AS trade_date,
        [try_cast(replace(field, ',', '') AS DOUBLE) FOR field IN fields[2:]] AS numbers,
        list_bool_and([
            field IN ('', '-', 'null') OR replace(field, ',', '') SIMILAR TO '-?\d+(\.\d+)?'
            FOR field IN fields[2:]
        ]) AS numeric
    FROM unquoted
),
checked AS (
    SELECT *, coalesce(
        NOT skipped AND array_to_string(raw_fields, ',') = line_text AND len(fields) IN (6, 7)
        AND year(trade_date) > 0 AND numeric AND length(symbol) <= 16, false
    ) AS valid
    FROM typed
)
SELECT *, valid AND row_number() OVER (
    PARTITION BY valid, symbol, trade_date ORDER BY file_id, line_no
) = 1 AS loaded
FROM checked
"""

INDEX_BARS = f"""
SELECT symbol, trade_date, numbers[1] AS open_price, numbers[2] AS high_price,
    numbers[3] AS low_price, numbers[4] AS close_price, numbers[5] AS adj_close,
    CASE WHEN len(numbers) = 6 THEN numbers[6] ELSE 0 END AS volume
FROM ({CLASSIFIED_LINES}) WHERE loaded
"""

INDEX_FILE_AUDIT = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (skipped) AS n_skipped,
    count(*) FILTER (NOT skipped AND NOT valid) AS n_invalid,
    count(*) FILTER (valid AND NOT loaded) AS n_duplicate, count(*) FILTER (loaded) AS n_loaded,
    min(trade_date) FILTER (loaded) AS first_date, max(trade_date) FILTER (loaded) AS last_date
FROM ({CLASSIFIED_LINES})
GROUP BY file_id
"""

RELOADED_PRICE_SUMMARY = """
SELECT symbol, count(*) AS n_rows, count(price) AS n_prices, min(trade_date) AS first_date,
    max(trade_date) AS last_date, min(price) AS min_price, max(price) AS max_price
FROM (
    SELECT nullif(ticker, '') AS symbol, trade_date,
        CASE WHEN isfinite(adj_close) THEN adj_close END AS price
    FROM eod_quotes
)
WHERE symbol IS NOT NULL OR trade_date IS NOT NULL OR price IS NOT NULL
GROUP BY symbol
"""

SHEETS_TEMPLATE = """
SELECT sheet, trade_date, min(symbol) AS first_symbol, max(symbol) AS last_symbol,
    list({value} ORDER BY symbol) AS {cells}
FROM (SELECT *, (1 + (dense_rank() OVER (ORDER BY symbol) - 1) // 1599)::INT AS sheet FROM ({panel}))
GROUP BY sheet, trade_date
"""
RETURN_SHEETS = SHEETS_TEMPLATE.format(panel=FILLED_RETURNS, value="ret", cells="rets")
PRICE_SHEETS = SHEETS_TEMPLATE.format(
    panel=FILLED_PRICE_PANEL, value="adj_close", cells="prices"
)

EXTRACTED_PRICES = f"WITH {DAILY_STAGES} SELECT * FROM fetched"
