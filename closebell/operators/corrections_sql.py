"""DuckDB reference queries used to test the ``corrections`` jobs."""

KEYED_MESSAGES = """
SELECT DISTINCT update_id, ticker, trade_date, issued_at, withdrawn IS TRUE AS withdrawn,
    CASE WHEN withdrawn IS NOT TRUE AND isfinite(adj_close) THEN adj_close END AS adj_close
FROM quote_updates
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
"""

LATEST_MESSAGES = f"""
SELECT * FROM ({KEYED_MESSAGES})
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY issued_at DESC, update_id DESC
) = 1
"""

DELIVERED_PRICES = """
SELECT ticker, trade_date, price AS adj_close, loaded_at AS last_loaded_at,
    count(*) OVER (PARTITION BY ticker, trade_date) AS n_deliveries
FROM (SELECT *, CASE WHEN isfinite(adj_close) THEN adj_close END AS price FROM eod_quotes)
WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY loaded_at DESC, price DESC NULLS LAST
) = 1
"""

QUOTE_PRICE_UPDATE = f"""
SELECT q.ticker, q.trade_date,
    CASE WHEN update_id IS NOT NULL THEN w.adj_close WHEN isfinite(q.adj_close) THEN q.adj_close END
        AS adj_close,
    loaded_at, update_id IS NOT NULL AS updated
FROM eod_quotes q LEFT JOIN ({LATEST_MESSAGES}) w USING (ticker, trade_date)
"""

QUOTE_UPSERT = f"""
SELECT ticker, trade_date,
    CASE WHEN update_id IS NULL THEN q.adj_close ELSE w.adj_close END AS adj_close,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN n_deliveries > 0 THEN 'updated' ELSE 'inserted' END
        AS origin
FROM ({DELIVERED_PRICES}) q FULL JOIN ({LATEST_MESSAGES}) w USING (ticker, trade_date)
WHERE withdrawn IS NOT TRUE
"""

CORRECTION_HISTORY = f"""
SELECT update_id, ticker, trade_date, (row_number() OVER versions)::INT AS version_no, adj_close,
    withdrawn, issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to,
    lead(update_id) OVER versions IS NULL AS is_current
FROM ({KEYED_MESSAGES})
WINDOW versions AS (PARTITION BY ticker, trade_date ORDER BY issued_at, update_id)
"""
