"""DuckDB reference queries for testing the ``portfolios`` and ``comovement`` jobs with the default
study. Jobs that invert or decompose a matrix have no reference query."""

from closebell.operators.cleaning_sql import (
    DAILY_STAGES,
    FILLED_RETURNS,
    LABELLED_RETURNS,
)

ASSET_MOMENTS = f"""
WITH returns AS MATERIALIZED ({LABELLED_RETURNS}),
assets AS MATERIALIZED (
    SELECT DISTINCT portfolio_id, symbol FROM portfolio_members
    WHERE symbol IN (SELECT symbol FROM returns)
),
usable AS MATERIALIZED (
    SELECT portfolio_id, symbol, trade_date, ret
    FROM assets JOIN returns USING (symbol)
    WHERE NOT held_out
    QUALIFY bool_and(ret IS NOT NULL) OVER (PARTITION BY portfolio_id, trade_date)
),
moments AS (
    SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
        avg(a.ret) AS mean_a, avg(b.ret) AS mean_b, covar_samp(a.ret, b.ret) AS covariance,
        covariance / nullif(stddev_samp(a.ret) * stddev_samp(b.ret), 0) AS correlation
    FROM usable a JOIN usable b USING (portfolio_id, trade_date)
    WHERE a.symbol <= b.symbol
    GROUP BY 1, 2, 3
)
SELECT * REPLACE (coalesce(n_days, 0) AS n_days)
FROM (
    SELECT portfolio_id, a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM assets a JOIN assets b USING (portfolio_id) WHERE a.symbol <= b.symbol
)
LEFT JOIN moments USING (portfolio_id, symbol_a, symbol_b)
"""

HELD_WEIGHTS = """
SELECT portfolio_id, symbol, sum(held_weight) FILTER (isfinite(held_weight)) AS weight
FROM portfolio_members GROUP BY portfolio_id, symbol
"""

HELD_PORTFOLIO_RETURNS = f"""
SELECT portfolio_id, trade_date,
    CASE WHEN count(r.ret) = count(*) THEN sum(weight * r.ret) END AS ret,
    count(*) - count(r.ret) AS n_missing
FROM ({HELD_WEIGHTS}) JOIN ({FILLED_RETURNS}) r USING (symbol)
WHERE weight IS NOT NULL
GROUP BY portfolio_id, trade_date
"""

PORTFOLIO_RISK_SHARES = f"""
WITH moments AS MATERIALIZED ({ASSET_MOMENTS}),
weights AS (SELECT portfolio_id, symbol, coalesce(weight, 0) AS weight FROM ({HELD_WEIGHTS})),
matrix AS (
    SELECT portfolio_id, symbol_a, symbol_b, covariance FROM moments
    UNION
    SELECT portfolio_id, symbol_b, symbol_a, covariance FROM moments
),
parts AS (
    SELECT m.portfolio_id, a.symbol, a.weight, a.weight * sum(b.weight * covariance) AS part
    FROM matrix m
    JOIN weights a ON a.portfolio_id = m.portfolio_id AND a.symbol = symbol_a
    JOIN weights b ON b.portfolio_id = m.portfolio_id AND b.symbol = symbol_b
    GROUP BY 1, 2, 3
)
SELECT portfolio_id, symbol, weight, part / nullif(sum(part) OVER whole, 0) AS risk_share,
    sqrt(252 * abs(sum(part) OVER whole)) AS portfolio_ann_sd
FROM parts
WINDOW whole AS (PARTITION BY portfolio_id)
"""

PORTFOLIO_COVERAGE = f"""
WITH {DAILY_STAGES},
members AS (
    SELECT *, CASE WHEN symbol IN (SELECT symbol FROM returns WHERE ret > 1) THEN 'outlier'
        WHEN symbol IN (SELECT symbol FROM complete) THEN 'asset'
        WHEN symbol IN (SELECT symbol FROM fetched) THEN 'incomplete' ELSE 'unknown' END AS fate
    FROM ({HELD_WEIGHTS})
)
SELECT portfolio_id, count(*) FILTER (fate = 'asset') AS n_assets,
    count(*) FILTER (fate = 'outlier') AS n_outliers,
    count(*) FILTER (fate = 'incomplete') AS n_incomplete,
    count(*) FILTER (fate = 'unknown') AS n_unknown,
    sum(abs(weight) * (fate = 'asset')::INT) / nullif(sum(abs(weight)), 0) AS weight_covered
FROM members
GROUP BY portfolio_id
"""

ALL_CORRELATIONS = f"""
WITH deviations AS MATERIALIZED (
    SELECT symbol, [ret - mean FOR ret IN rets] AS deviation
    FROM (
        SELECT symbol, list(ret ORDER BY trade_date) AS rets, avg(ret) AS mean
        FROM (SELECT symbol, trade_date, coalesce(ret, 0) AS ret FROM ({FILLED_RETURNS}))
        GROUP BY symbol HAVING min(ret) < max(ret)
    )
)
SELECT a.symbol, b.symbol AS peer, list_cosine_similarity(a.deviation, b.deviation) AS correlation
FROM deviations a JOIN deviations b ON a.symbol <> b.symbol
"""

TOP_CORRELATED_PEERS = f"""
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INT
        AS place,
    peer, correlation
FROM ({ALL_CORRELATIONS})
QUALIFY place <= 5
"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ({ALL_CORRELATIONS}) WHERE correlation >= 0.9),
symbols AS MATERIALIZED (SELECT DISTINCT symbol FROM ({FILLED_RETURNS})),
reach(symbol, reached) AS (
    SELECT symbol, symbol FROM symbols
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = reached
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS n_links
FROM reach
GROUP BY symbol
"""
