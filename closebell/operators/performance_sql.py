"""DuckDB reference queries that give the tests the expected output of the ``performance``, ``market``
and ``models`` jobs for the default study."""

from closebell.operators.cleaning_sql import (
    FILLED_RETURNS,
    LABELLED_RETURNS,
    MONTHLY_RETURNS,
)

# Set values below 1e-10 in magnitude to 0 in all columns except the listed ones.
SNAP_TO_ZERO = """
{0}, CASE WHEN abs(COLUMNS(* EXCLUDE ({0}))) < 1e-10 THEN 0 ELSE COLUMNS(* EXCLUDE ({0})) END
"""

ANNUAL_RATE = "CASE WHEN product(1 + {0}) >= 0 THEN pow(product(1 + {0}), 252 / count({0})) - 1 END"

ANNUAL_MEASURES = f"""
{ANNUAL_RATE.format("ret")} AS ann_return, stddev_samp(ret) * sqrt(252) AS ann_sd,
CASE WHEN ann_sd >= 1e-10 THEN ann_return / ann_sd END AS sharpe
"""

# Compute P(|T| < t) at angle = atan(t / sqrt(freedom)), integrating the angle's density by Simpson's rule.
T_DENSITY = """
2 * exp(lgamma((freedom + 1) / 2) - lgamma(freedom / 2)) / sqrt(pi()) * pow(cos({0}), freedom - 1)
"""
T_CENTRAL_PROBABILITY = f"""
angle / 6000 * list_sum([
    CASE WHEN i IN (0, 2000) THEN 1 ELSE 2 + 2 * (i % 2) END * {T_DENSITY.format("angle * i / 2000")}
    FOR i IN range(2001)
])
"""

SHAPE_MOMENTS = f"""
SELECT symbol, count(ret) AS n_obs, count(*) - count(ret) AS n_missing, min(ret) AS min_ret,
    quantile_cont(ret, 0.25) AS q1, median(ret) AS median_ret, avg(ret) AS mean_ret,
    CASE WHEN product(1 + ret) >= 0 THEN pow(product(1 + ret), 1 / n_obs) - 1 END AS geo_mean,
    quantile_cont(ret, 0.75) AS q3, max(ret) AS max_ret, var_samp(ret) AS var_ret,
    stddev_samp(ret) AS stdev, stdev / sqrt(n_obs) AS se_mean,
    avg(d ** 3) / nullif(avg(d * d), 0) ** 1.5 AS skewness,
    avg(d ** 4) / nullif(avg(d * d), 0) ** 2 - 3 AS excess_kurtosis
FROM (SELECT *, ret - avg(ret) OVER (PARTITION BY symbol) AS d FROM ({FILLED_RETURNS}))
GROUP BY symbol
"""

RETURN_STATS = f"""
WITH RECURSIVE moments AS MATERIALIZED ({SHAPE_MOMENTS}),
newton(freedom, step, angle) AS (
    SELECT DISTINCT n_obs - 1, 0, 0::DOUBLE FROM moments WHERE n_obs > 1
    UNION ALL
    SELECT freedom, step + 1, angle + (0.95 - {T_CENTRAL_PROBABILITY}) / ({T_DENSITY.format("angle")})
    FROM newton WHERE step < 12
)
SELECT {SNAP_TO_ZERO.format("symbol, n_obs, n_missing")}
FROM (
    SELECT symbol, n_obs, n_missing, min_ret, q1, median_ret, mean_ret, geo_mean, q3, max_ret,
        se_mean, mean_ret - se_mean * tan(angle) * sqrt(freedom) AS lcl_mean,
        mean_ret + se_mean * tan(angle) * sqrt(freedom) AS ucl_mean,
        var_ret, stdev, skewness, excess_kurtosis
    FROM moments LEFT JOIN newton ON freedom = n_obs - 1 AND step = 12
)
"""

DISTRIBUTION_STATS = f"""
SELECT symbol, n_obs, stdev, skewness, excess_kurtosis + 3 AS kurtosis, excess_kurtosis,
    CASE WHEN n >= 3 THEN skewness * sqrt(n * (n - 1)) / (n - 2) END AS sample_skewness,
    CASE WHEN n >= 4 THEN ((n + 1) * excess_kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3)) END
        AS sample_excess_kurtosis
FROM (SELECT *, n_obs AS n FROM ({SHAPE_MOMENTS}))
"""

ANNUALIZED_RETURNS = f"""
SELECT {SNAP_TO_ZERO.format("symbol, n_obs")}
FROM (SELECT symbol, count(ret) AS n_obs, {ANNUAL_MEASURES} FROM ({FILLED_RETURNS}) GROUP BY symbol)
"""

MONTHLY_ANNUALIZED_RETURNS = f"""
SELECT {SNAP_TO_ZERO.format("symbol, n_obs")}
FROM (
    SELECT symbol, count(ret) AS n_obs, {ANNUAL_MEASURES.replace("252", "12")}
    FROM ({MONTHLY_RETURNS}) GROUP BY symbol
)
"""

CUMULATIVE_RETURN = f"""
SELECT {SNAP_TO_ZERO.format("symbol, n_obs")}
FROM (
    SELECT symbol, count(ret) AS n_obs, product(1 + ret) - 1 AS cum_return
    FROM ({FILLED_RETURNS}) GROUP BY symbol
)
"""

SORTED_RETURNS = f"""
SELECT symbol, ret, count(ret) OVER (PARTITION BY symbol) AS n,
    row_number() OVER (PARTITION BY symbol ORDER BY ret NULLS LAST) AS i
FROM ({FILLED_RETURNS})
"""

BOX_STATS = f"""
WITH sorted AS MATERIALIZED (SELECT *, ((n + 3) // 2) / 2 AS depth FROM ({SORTED_RETURNS})),
hinges AS (
    SELECT symbol, avg(ret) FILTER (abs(i - depth) < 1) AS low,
        avg(ret) FILTER (abs(n + 1 - i - depth) < 1) AS high, 1.5 * (high - low) AS reach
    FROM sorted GROUP BY symbol
)
SELECT symbol, count(ret) AS n_obs, min(ret) FILTER (ret >= low - reach) AS lower_whisker,
    low AS lower_hinge, median(ret) AS median_ret, high AS upper_hinge,
    max(ret) FILTER (ret <= high + reach) AS upper_whisker, avg(ret) AS mean_ret,
    count(*) FILTER (ret < low - reach) AS n_low_outliers,
    count(*) FILTER (ret > high + reach) AS n_high_outliers
FROM sorted JOIN hinges USING (symbol)
GROUP BY symbol, low, high
"""

DOWNSIDE_RISK = f"""
SELECT symbol, count(ret) AS n_obs, quantile_cont(ret, 0.05) AS var_95,
    avg(ret) FILTER (i <= ceil(n / 20)) AS shortfall_95,
    sqrt(avg(ret * ret * (ret < 0)::INT)) AS downside_dev,
    avg(ret) / nullif(downside_dev, 0) AS sortino
FROM ({SORTED_RETURNS})
GROUP BY symbol
"""

DRAWDOWN_CURVE = f"""
SELECT {SNAP_TO_ZERO.format("symbol, trade_date, wealth, peak")}
FROM (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY symbol ORDER BY trade_date)) AS peak,
        wealth / peak - 1 AS drawdown
    FROM (
        SELECT symbol, trade_date,
            product(1 + coalesce(ret, 0)) OVER (PARTITION BY symbol ORDER BY trade_date) AS wealth
        FROM ({FILLED_RETURNS})
    )
)
"""

CUMULATIVE_CURVE = f"""
SELECT {SNAP_TO_ZERO.format("symbol, trade_date")}
FROM (SELECT symbol, trade_date, wealth - 1 AS cum_return FROM ({DRAWDOWN_CURVE}))
"""

DRAWDOWN_EPISODES = f"""
WITH days AS (
    SELECT *, lead(trade_date) OVER in_order AS next_date,
        count(*) FILTER (drawdown = 0) OVER in_order AS spell
    FROM ({DRAWDOWN_CURVE})
    WINDOW in_order AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, min(trade_date) AS start_date,
    min(trade_date) FILTER (drawdown - depth <= 1e-10) AS trough_date,
    last(next_date ORDER BY trade_date) AS recovery_date, count(*) AS n_days, depth
FROM (
    SELECT *, min(drawdown) OVER (PARTITION BY symbol, spell) AS depth FROM days WHERE drawdown < 0
)
GROUP BY symbol, spell, depth
"""

RETURNS_WITH_BENCHMARK = f"""
SELECT symbol, trade_date, ret, bench_ret, ret - bench_ret AS excess_ret
FROM ({LABELLED_RETURNS}) WHERE symbol <> 'BENCH'
"""

RELATIVE_PERFORMANCE = f"""
SELECT symbol, trade_date,
    product(1 + ret) OVER so_far / nullif(product(1 + bench_ret) OVER so_far, 0) AS relative_wealth
FROM ({RETURNS_WITH_BENCHMARK})
WHERE excess_ret IS NOT NULL
WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_date)
"""

PAIRED_RETURNS = f"""
SELECT symbol, trade_date, held_out, CASE WHEN bench_ret IS NOT NULL THEN ret END AS r,
    CASE WHEN ret IS NOT NULL THEN bench_ret END AS b
FROM ({LABELLED_RETURNS}) WHERE symbol <> 'BENCH'
"""

CAPM_TABLE = f"""
WITH fits AS (
    SELECT symbol, count(r) AS n_obs, covar_pop(r, b) / nullif(var_pop(b), 0) AS beta,
        avg(r) - beta * avg(b) AS alpha,
        covar_pop(r, b) FILTER (b > 0) / nullif(var_pop(b) FILTER (b > 0), 0) AS beta_bull,
        covar_pop(r, b) FILTER (b < 0) / nullif(var_pop(b) FILTER (b < 0), 0) AS beta_bear,
        covar_pop(r, b) / nullif(stddev_pop(r) * stddev_pop(b), 0) AS correlation,
        stddev_samp(r - b) * sqrt(252) AS tracking_error,
        {ANNUAL_RATE.format("r")} AS ann_r, {ANNUAL_RATE.format("b")} AS ann_b,
        CASE WHEN n_obs > 2 THEN n_obs - 2 END AS freedom,
        atan2(abs(correlation), sqrt(abs(1 - correlation ** 2))) AS angle
    FROM ({PAIRED_RETURNS})
    GROUP BY symbol
)
SELECT {SNAP_TO_ZERO.format("symbol, n_obs")}
FROM (
    SELECT symbol, n_obs, alpha, beta, beta_bull, beta_bear, correlation,
        correlation ** 2 AS r_squared, round(1 - {T_CENTRAL_PROBABILITY}, 4) AS corr_p_value,
        (1 + alpha) ** 252 - 1 AS ann_alpha, tracking_error, ann_r - ann_b AS active_premium,
        CASE WHEN tracking_error >= 1e-10 THEN active_premium / tracking_error END
            AS information_ratio,
        CASE WHEN abs(beta) >= 1e-10 THEN ann_r / beta END AS treynor_ratio
    FROM fits
)
"""

ROLLING_RISK = f"""
SELECT symbol, trade_date, count(r) OVER span AS n_obs,
    stddev_samp(r) OVER span * sqrt(252) AS ann_sd,
    covar_samp(r, b) OVER span / nullif(var_samp(b) OVER span, 0) AS beta,
    covar_samp(r, b) OVER span / nullif(stddev_samp(r) OVER span * stddev_samp(b) OVER span, 0)
        AS correlation
FROM ({PAIRED_RETURNS})
WINDOW span AS (PARTITION BY symbol ORDER BY trade_date ROWS 251 PRECEDING)
QUALIFY count(*) OVER span = 252
"""

MARKET_CROSS_SECTION = f"""
SELECT trade_date, count(r) AS n_stocks, count(*) FILTER (r > 0) AS n_up,
    count(*) FILTER (r < 0) AS n_down, avg(r) AS mean_ret, median(r) AS median_ret,
    stddev_samp(r) AS stdev,
    product(1 + coalesce(avg(r), 0)) OVER (ORDER BY trade_date) - 1 AS cum_return, bench_ret
FROM (
    SELECT *,
        CASE WHEN symbol <> 'BENCH' AND symbol NOT IN (SELECT symbol FROM eod_indices) THEN ret END
            AS r
    FROM ({LABELLED_RETURNS})
)
GROUP BY trade_date, bench_ret
"""

YEARLY_RETURN_RANKING = f"""
WITH years AS (
    SELECT symbol, year(trade_date)::INT AS y, count(*) AS n_obs, product(1 + ret) - 1 AS year_return
    FROM ({FILLED_RETURNS}) WHERE ret IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *,
        year_return - max(year_return) FILTER (symbol = 'BENCH') OVER (PARTITION BY y)
            AS excess_return,
        rank() OVER (PARTITION BY y ORDER BY round(year_return, 8) DESC) AS place
    FROM years
)
SELECT {SNAP_TO_ZERO.format("symbol, y, n_obs")} FROM ranked
"""

MARKET_MODEL_HOLDOUT = f"""
WITH paired AS MATERIALIZED ({PAIRED_RETURNS}),
fits AS (
    SELECT symbol, covar_pop(r, b) / nullif(var_pop(b), 0) AS beta, avg(r) AS train_mean,
        avg(r) - beta * avg(b) AS alpha
    FROM paired WHERE NOT held_out GROUP BY symbol
)
SELECT symbol, count(r) FILTER (NOT held_out) AS n_train, count(r) FILTER (held_out) AS n_test,
    alpha, beta, sqrt(avg((r - alpha - beta * b) ** 2) FILTER (held_out)) AS test_rmse,
    avg(r - alpha - beta * b) FILTER (held_out) AS test_bias,
    sqrt(avg((r - train_mean) ** 2) FILTER (held_out)) AS baseline_rmse
FROM paired LEFT JOIN fits USING (symbol)
GROUP BY symbol, alpha, beta
"""
