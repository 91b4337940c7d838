"""Reference SQL, in DuckDB's dialect, for queries whose result can be stated.

Each statement reads the raw tables as views under their own names
(``fund_master``, ``nav_history``, ...). They are written independently of
the Spark jobs (window ranking instead of struct maxima, ASOF joins instead
of generated fills, built-in quantiles instead of a distributed sort), so a
test comparing the two checks the semantics rather than the code. Shared
steps are common table expressions composed from the constants below.
"""

from __future__ import annotations


def _strip(e: str) -> str:
    return rf"regexp_replace({e}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _iso_date(e: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({e}, '%Y-%m-%d') AS DATE) END"
    )


def _plain_number(e: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({e}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({e} AS DOUBLE) END"
    )


def _month(e: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({e} || '-01', '%Y-%m-%d') AS DATE) END"
    )


# Cleaned NAV: valid rows, winner per fund and day by window ranking, then
# every calendar day filled with an ASOF join to the latest winner.
CLEAN_NAV_CTES = f"""
nav_parsed AS (
  SELECT amfi_code, nav_date AS nav_date_text, nav, ingested_at,
         {_iso_date(_strip('nav_date'))} AS d
  FROM nav_history),
nav_valid AS (
  SELECT * FROM nav_parsed WHERE d IS NOT NULL AND nav IS NOT NULL AND NOT isnan(nav) AND nav > 0),
nav_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY amfi_code, d
                               ORDER BY ingested_at DESC, nav DESC, nav_date_text DESC) AS rn
  FROM nav_valid),
nav_win AS (SELECT amfi_code, d, nav FROM nav_ranked WHERE rn = 1),
nav_span AS (SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM nav_win GROUP BY amfi_code),
nav_days AS (
  SELECT amfi_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS nav_date
  FROM nav_span),
clean_nav AS (
  SELECT g.amfi_code, g.nav_date, w.nav
  FROM nav_days g ASOF JOIN nav_win w ON g.amfi_code = w.amfi_code AND g.nav_date >= w.d)
"""

RETURNS_CTES = CLEAN_NAV_CTES + """,
ret_all AS (
  SELECT amfi_code, nav_date, nav,
         nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS daily_return,
         row_number() OVER (PARTITION BY amfi_code ORDER BY nav_date) AS rn
  FROM clean_nav),
fund_returns AS (SELECT amfi_code, nav_date, nav, daily_return FROM ret_all WHERE rn > 1)
"""

CLEAN_TX_CTES = f"""
tx_text AS (
  SELECT *, {_strip('transaction_date')} AS td, lower({_strip('transaction_type')}) AS tt,
         upper({_strip('kyc_status')}) AS ks
  FROM fund_txns),
tx_typed AS (
  SELECT txn_ref, amfi_code, investor_id,
         CASE WHEN regexp_full_match(td, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(td, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(td, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN CAST(try_strptime(td, '%Y-%m-%d %H:%M:%S') AS DATE) END AS transaction_date,
         CASE tt WHEN 'sip' THEN 'SIP' WHEN 'systematic investment plan' THEN 'SIP'
                 WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'one-time' THEN 'Lumpsum'
                 WHEN 'redemption' THEN 'Redemption' WHEN 'withdrawal' THEN 'Redemption'
                 WHEN 'sell' THEN 'Redemption' ELSE 'Other' END AS transaction_type,
         amount_inr AS raw_amount,
         CASE WHEN ks IN ('Y', 'N', 'P') THEN ks ELSE 'N' END AS kyc_status,
         state, city_tier, age_group, gender, ingested_at
  FROM tx_text),
clean_tx AS (
  SELECT txn_ref, amfi_code, investor_id, transaction_date, transaction_type,
         CAST(raw_amount AS DECIMAL(18,2)) AS amount_inr, kyc_status, state, city_tier,
         age_group, gender, ingested_at
  FROM tx_typed
  WHERE transaction_date IS NOT NULL AND raw_amount > 0 AND NOT isnan(raw_amount))
"""

DIM_CTES = """
dim_fund AS (SELECT DISTINCT amfi_code, fund_house, category, sub_category FROM fund_master)
"""


def _repaired(col: str) -> str:
    parsed = _plain_number(_strip(col))
    return f"CASE WHEN ({parsed}) BETWEEN -100 AND 500 THEN ({parsed}) ELSE 0.0 END"


CLEAN_PERF_CTES = f"""
clean_perf AS (
  SELECT amfi_code, scheme_name, fund_house, category, plan,
         {_repaired('return_1yr_pct')} AS return_1yr_pct,
         {_repaired('return_3yr_pct')} AS return_3yr_pct,
         {_repaired('return_5yr_pct')} AS return_5yr_pct,
         benchmark_3yr_pct, alpha, beta, sharpe_ratio, sortino_ratio, std_dev_ann_pct,
         max_drawdown_pct, aum_crore,
         CASE WHEN expense_ratio_pct < 0.1 THEN 0.1 WHEN expense_ratio_pct > 2.5 THEN 2.5
              ELSE expense_ratio_pct END AS expense_ratio_pct,
         morningstar_rating, risk_grade
  FROM scheme_performance),
fact_perf AS (
  SELECT amfi_code, return_1yr_pct, return_3yr_pct, return_5yr_pct, aum_crore,
         expense_ratio_pct AS expense_ratio
  FROM clean_perf)
"""


def _pct_rank(v: str, descending: bool = False) -> str:
    order = f"{v} DESC" if descending else v
    return (
        f"CASE WHEN {v} IS NULL THEN NULL ELSE "
        f"(rank() OVER (PARTITION BY {v} IS NULL ORDER BY {order}) "
        f"+ (count(*) OVER (PARTITION BY {v}) - 1) / 2.0) / count({v}) OVER () END"
    )


SCORECARD_CTES = CLEAN_PERF_CTES + f""",
ranked AS (
  SELECT amfi_code, scheme_name, fund_house, category,
         {_pct_rank('return_3yr_pct')} AS rank_3yr,
         {_pct_rank('sharpe_ratio')} AS rank_sharpe,
         {_pct_rank('alpha')} AS rank_alpha,
         {_pct_rank('expense_ratio_pct', descending=True)} AS rank_expense,
         {_pct_rank('max_drawdown_pct')} AS rank_drawdown
  FROM clean_perf),
scorecard AS (
  SELECT *, 100 * (0.30 * coalesce(rank_3yr, 0.5) + 0.25 * coalesce(rank_sharpe, 0.5)
                   + 0.20 * coalesce(rank_alpha, 0.5) + 0.15 * coalesce(rank_expense, 0.5)
                   + 0.10 * coalesce(rank_drawdown, 0.5)) AS fund_score
  FROM ranked),
top5 AS (
  SELECT amfi_code, scheme_name FROM scorecard
  ORDER BY round(fund_score, 6) DESC, amfi_code LIMIT 5)
"""

INDEX_CTES = f"""
idx_parsed AS (
  SELECT index_name,
         {_iso_date('index_date')} AS index_date,
         {_plain_number(_strip("replace(close_value, ',', '')"))} AS close
  FROM index_levels),
idx_day AS (
  SELECT index_name, index_date, max(close) AS close FROM idx_parsed
  WHERE index_name IS NOT NULL AND index_date IS NOT NULL GROUP BY 1, 2),
idx_filled AS (
  SELECT index_name, index_date,
         last_value(close IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY index_date
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM idx_day),
idx_obs AS (
  SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY index_date) AS rn,
         close / lag(close) OVER (PARTITION BY index_name ORDER BY index_date) - 1 AS market_return
  FROM idx_filled WHERE close IS NOT NULL),
index_returns AS (
  SELECT index_name, index_date, close AS close_value, market_return FROM idx_obs WHERE rn > 1)
"""

# A pooled series of all index rows whose name matches 'Nifty 100'.
NIFTY100_CTES = f"""
n100_parsed AS (
  SELECT {_iso_date('index_date')} AS index_date,
         {_plain_number(_strip("replace(close_value, ',', '')"))} AS close
  FROM index_levels WHERE regexp_matches(index_name, 'Nifty 100', 'i')),
n100_day AS (SELECT index_date, max(close) AS close FROM n100_parsed WHERE index_date IS NOT NULL GROUP BY 1),
n100_filled AS (
  SELECT index_date, last_value(close IGNORE NULLS) OVER (ORDER BY index_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close FROM n100_day),
n100_obs AS (
  SELECT index_date, row_number() OVER (ORDER BY index_date) AS rn,
         close / lag(close) OVER (ORDER BY index_date) - 1 AS r
  FROM n100_filled WHERE close IS NOT NULL),
n100_returns AS (SELECT index_date, r FROM n100_obs WHERE rn > 1)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes)


CLEAN_NAV_HISTORY_SQL = _with(CLEAN_NAV_CTES) + "\nSELECT amfi_code, nav_date, nav FROM clean_nav"

NAV_REJECTS_SQL = _with(CLEAN_NAV_CTES) + """
SELECT amfi_code, nav_date_text, nav, ingested_at,
       CASE WHEN d IS NULL THEN 'bad_date'
            WHEN nav IS NULL OR isnan(nav) OR nav <= 0 THEN 'bad_nav' END AS reason
FROM nav_parsed WHERE d IS NULL OR nav IS NULL OR isnan(nav) OR nav <= 0
UNION ALL
SELECT amfi_code, nav_date_text, nav, ingested_at, 'superseded' FROM nav_ranked WHERE rn > 1
"""

CLEAN_TRANSACTIONS_SQL = _with(CLEAN_TX_CTES) + "\nSELECT * FROM clean_tx"

CLEAN_PERFORMANCE_SQL = _with(CLEAN_PERF_CTES) + "\nSELECT * FROM clean_perf"

BUILD_DIM_FUND_SQL = _with(DIM_CTES) + "\nSELECT * FROM dim_fund"

BUILD_FACT_NAV_SQL = _with(CLEAN_NAV_CTES) + """
SELECT row_number() OVER (ORDER BY amfi_code, nav_date) AS nav_id, amfi_code, nav_date, nav FROM clean_nav
"""

BUILD_FACT_TRANSACTIONS_SQL = _with(CLEAN_TX_CTES) + """
SELECT row_number() OVER (ORDER BY ingested_at, txn_ref) AS transaction_id, amfi_code,
       transaction_date, transaction_type, amount_inr, kyc_status, state
FROM clean_tx
"""

STATE_TYPE_ACTIVITY_SQL = _with(CLEAN_TX_CTES) + """
SELECT state, transaction_type, COUNT(*) AS total_transactions,
       CAST(SUM(amount_inr) AS DECIMAL(28,2)) AS aggregate_volume
FROM clean_tx GROUP BY state, transaction_type ORDER BY total_transactions DESC
"""

KYC_DISTRIBUTION_SQL = _with(CLEAN_TX_CTES) + """
SELECT kyc_status, COUNT(*) AS customer_record_count FROM clean_tx GROUP BY kyc_status
"""

KYC_EXPOSURE_SQL = _with(CLEAN_TX_CTES) + """
SELECT kyc_status, COUNT(*) AS transaction_count,
       CAST(SUM(amount_inr) AS DECIMAL(28,2)) AS total_stuck_volume_inr,
       ROUND(AVG(amount_inr), 2) AS avg_transaction_size
FROM clean_tx WHERE kyc_status IN ('N', 'P') GROUP BY kyc_status
"""

DAILY_RETURNS_SQL = _with(RETURNS_CTES) + "\nSELECT amfi_code, nav_date, daily_return FROM fund_returns"

TRAILING_CAGR_SQL = _with(CLEAN_NAV_CTES) + """,
ends AS (SELECT amfi_code, max(nav_date) AS e FROM clean_nav GROUP BY amfi_code),
horizons AS (SELECT unnest([1, 3, 5]) AS y),
windows AS (
  SELECT n.amfi_code, h.y, count(*) AS cnt, arg_min(n.nav, n.nav_date) AS first_nav,
         arg_max(n.nav, n.nav_date) AS last_nav
  FROM clean_nav n JOIN ends USING (amfi_code), horizons h
  WHERE n.nav_date >= CAST(ends.e - h.y * INTERVAL 1 YEAR AS DATE)
  GROUP BY n.amfi_code, h.y),
cagr AS (
  SELECT amfi_code, y, CASE WHEN cnt >= 2 THEN (pow(last_nav / first_nav, 1.0 / y) - 1) * 100 END AS c
  FROM windows)
SELECT amfi_code,
       max(c) FILTER (WHERE y = 1) AS cagr_1yr_pct,
       max(c) FILTER (WHERE y = 3) AS cagr_3yr_pct,
       max(c) FILTER (WHERE y = 5) AS cagr_5yr_pct
FROM cagr GROUP BY amfi_code
"""

_RATIOS = """
  CASE WHEN stddev_samp(daily_return) > 0
       THEN (avg(daily_return) - 0.065 / 252) / stddev_samp(daily_return) * sqrt(252) END AS sharpe_ratio,
  CASE WHEN stddev_samp(daily_return) FILTER (WHERE daily_return < 0) > 0
       THEN (avg(daily_return) - 0.065 / 252)
            / stddev_samp(daily_return) FILTER (WHERE daily_return < 0) * sqrt(252) END AS sortino_ratio
"""

SHARPE_RATIO_SQL = _with(RETURNS_CTES) + f"""
SELECT amfi_code, {_RATIOS.split('END AS sharpe_ratio,')[0]} END AS sharpe_ratio
FROM fund_returns GROUP BY amfi_code
"""

SORTINO_RATIO_SQL = _with(RETURNS_CTES) + f"""
SELECT amfi_code, {_RATIOS.split('END AS sharpe_ratio,')[1]}
FROM fund_returns GROUP BY amfi_code
"""

DRAWDOWN_SERIES_SQL = _with(RETURNS_CTES) + """
SELECT amfi_code, nav_date, nav,
       max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date ROWS UNBOUNDED PRECEDING) AS running_peak,
       nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date ROWS UNBOUNDED PRECEDING) - 1 AS drawdown
FROM fund_returns
"""

RISK_METRICS_SQL = _with(RETURNS_CTES) + f""",
dd AS (
  SELECT *, nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date ROWS UNBOUNDED PRECEDING) - 1 AS drawdown
  FROM fund_returns)
SELECT amfi_code, {_RATIOS}, min(drawdown) * 100 AS max_drawdown_pct
FROM dd GROUP BY amfi_code
"""

WORST_DRAWDOWN_SQL = _with(RETURNS_CTES) + """,
dd AS (
  SELECT *, nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date ROWS UNBOUNDED PRECEDING) - 1 AS drawdown
  FROM fund_returns),
trough AS (
  SELECT amfi_code, min(drawdown) AS worst, arg_min(nav_date, (drawdown, nav_date)) AS trough_date
  FROM dd GROUP BY amfi_code),
peak AS (
  SELECT d.amfi_code, arg_min(d.nav_date, (-d.nav, d.nav_date)) AS peak_date
  FROM dd d JOIN trough t ON d.amfi_code = t.amfi_code AND d.nav_date <= t.trough_date
  GROUP BY d.amfi_code)
SELECT t.amfi_code, t.worst * 100 AS max_drawdown_pct, p.peak_date, t.trough_date
FROM trough t JOIN peak p USING (amfi_code)
"""

RETURN_SUMMARY_SQL = _with(RETURNS_CTES) + """
SELECT count(daily_return) AS n, avg(daily_return) AS mean, stddev_samp(daily_return) AS sd,
       min(daily_return) AS min_return,
       quantile_cont(daily_return, 0.25) AS p25, quantile_cont(daily_return, 0.5) AS p50,
       quantile_cont(daily_return, 0.75) AS p75, max(daily_return) AS max_return
FROM fund_returns
"""

TOP_FUNDS_BY_COVERAGE_SQL = _with(RETURNS_CTES) + """
SELECT amfi_code, count(daily_return) AS return_count FROM fund_returns
GROUP BY amfi_code ORDER BY return_count DESC, amfi_code LIMIT 10
"""

RETURN_CORRELATION_SQL = _with(RETURNS_CTES) + """,
top10 AS (
  SELECT amfi_code FROM fund_returns GROUP BY amfi_code
  ORDER BY count(daily_return) DESC, amfi_code LIMIT 10),
r AS (SELECT * FROM fund_returns WHERE amfi_code IN (SELECT amfi_code FROM top10)),
pairs AS (
  SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b, count(*) AS n,
         var_samp(a.daily_return) AS va, var_samp(b.daily_return) AS vb,
         corr(a.daily_return, b.daily_return) AS c
  FROM r a JOIN r b ON a.nav_date = b.nav_date GROUP BY 1, 2)
SELECT x.amfi_code AS fund_a, y.amfi_code AS fund_b,
       CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0 THEN p.c END AS correlation
FROM top10 x CROSS JOIN top10 y
LEFT JOIN pairs p ON p.fund_a = x.amfi_code AND p.fund_b = y.amfi_code
"""

SELECT_BENCHMARK_SQL = """
SELECT index_date, index_name, close_value FROM index_levels
WHERE regexp_matches(index_name, 'Nifty 50$', 'i')
"""

BENCHMARK_RETURNS_SQL = _with(INDEX_CTES) + "\nSELECT * FROM index_returns"

ALIGN_RETURNS_SQL = _with(RETURNS_CTES, INDEX_CTES) + """
SELECT f.amfi_code, i.index_name, f.nav_date AS return_date, f.daily_return AS fund_return,
       i.market_return AS index_return
FROM fund_returns f JOIN index_returns i ON f.nav_date = i.index_date
"""

ALPHA_BETA_SQL = _with(RETURNS_CTES, INDEX_CTES) + """,
pairs AS (
  SELECT f.amfi_code, i.index_name, f.daily_return AS y, i.market_return AS x
  FROM fund_returns f JOIN index_returns i ON f.nav_date = i.index_date),
fit AS (
  SELECT amfi_code, index_name, count(*) AS observations, var_samp(x) AS vx, var_samp(y) AS vy,
         regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
  FROM pairs GROUP BY 1, 2)
SELECT amfi_code, index_name,
       CASE WHEN vx > 0 THEN round(intercept * 252 * 100, 4) END AS alpha_pct,
       CASE WHEN vx > 0 THEN round(slope, 4) END AS beta,
       CASE WHEN vx > 0 AND vy > 0 THEN round(r2, 4) END AS r_squared,
       observations
FROM fit WHERE observations >= 30
"""

FUND_SCORECARD_SQL = _with(SCORECARD_CTES) + """
SELECT amfi_code, scheme_name, fund_house, category, coalesce(rank_3yr, 0.5) AS rank_3yr,
       coalesce(rank_sharpe, 0.5) AS rank_sharpe, coalesce(rank_alpha, 0.5) AS rank_alpha,
       coalesce(rank_expense, 0.5) AS rank_expense, coalesce(rank_drawdown, 0.5) AS rank_drawdown, fund_score
FROM scorecard ORDER BY round(fund_score, 6) DESC, amfi_code
"""

TOP_FUND_HISTORY_SQL = _with(SCORECARD_CTES, CLEAN_NAV_CTES) + """
SELECT n.amfi_code, t.scheme_name, n.nav_date, n.nav FROM clean_nav n JOIN top5 t USING (amfi_code)
"""

TRACKING_ERROR_SQL = _with(SCORECARD_CTES, RETURNS_CTES, NIFTY100_CTES) + """
SELECT t.amfi_code, t.scheme_name, stddev_samp(f.daily_return - i.r) * sqrt(252) * 100 AS tracking_error_pct
FROM top5 t JOIN fund_returns f USING (amfi_code) JOIN n100_returns i ON f.nav_date = i.index_date
GROUP BY t.amfi_code, t.scheme_name
"""

AUM_BY_HOUSE_YEAR_SQL = f"""
WITH a AS (SELECT {_iso_date('snapshot_date')} AS d, fund_house, aum_crore FROM aum_snapshots)
SELECT CAST(year(d) AS INTEGER) AS year, fund_house, avg(aum_crore) AS avg_aum_crore
FROM a WHERE d IS NOT NULL AND year(d) BETWEEN 2022 AND 2025 AND fund_house IS NOT NULL
GROUP BY 1, 2
"""

DEMOGRAPHIC_SHARE_SQL = _with(CLEAN_TX_CTES) + """
SELECT 'age_group' AS dimension, age_group AS value, count(*) AS transaction_count,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean_tx WHERE age_group IS NOT NULL GROUP BY age_group
UNION ALL
SELECT 'gender', gender, count(*), 100.0 * count(*) / sum(count(*)) OVER ()
FROM clean_tx WHERE gender IS NOT NULL GROUP BY gender
"""

AMOUNT_BOX_STATS_SQL = _with(CLEAN_TX_CTES) + """,
q AS (
  SELECT age_group, quantile_cont(CAST(amount_inr AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(amount_inr AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(amount_inr AS DOUBLE), 0.75) AS q3
  FROM clean_tx WHERE age_group IS NOT NULL GROUP BY age_group)
SELECT q.age_group, q.q1, q.median, q.q3,
       min(CAST(t.amount_inr AS DOUBLE)) FILTER (WHERE CAST(t.amount_inr AS DOUBLE) >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(CAST(t.amount_inr AS DOUBLE)) FILTER (WHERE CAST(t.amount_inr AS DOUBLE) <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE CAST(t.amount_inr AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1)
                         OR CAST(t.amount_inr AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN clean_tx t USING (age_group)
GROUP BY q.age_group, q.q1, q.median, q.q3
"""

VOLUME_BY_STATE_SQL = _with(CLEAN_TX_CTES) + """
SELECT state, CAST(sum(amount_inr) AS DECIMAL(28,2)) AS total_amount_inr
FROM clean_tx WHERE state IS NOT NULL GROUP BY state ORDER BY total_amount_inr DESC
"""

CITY_TIER_SHARE_SQL = _with(CLEAN_TX_CTES) + """
SELECT city_tier, CAST(sum(amount_inr) AS DECIMAL(28,2)) AS total_amount_inr,
       100.0 * CAST(sum(amount_inr) AS DOUBLE) / sum(CAST(sum(amount_inr) AS DOUBLE)) OVER () AS pct
FROM clean_tx WHERE city_tier IS NOT NULL GROUP BY city_tier
"""

FOLIO_MILESTONES_SQL = f"""
WITH m AS (
  SELECT {_month('month')} AS m, max(total_folios_crore) AS t FROM folio_counts
  WHERE {_month('month')} IS NOT NULL GROUP BY 1)
SELECT min(m) AS first_month, arg_min(t, m) AS start_value, max(m) AS last_month, arg_max(t, m) AS end_value
FROM m
"""

SECTOR_ALLOCATION_SQL = f"""
WITH h AS (SELECT *, {_iso_date(_strip('portfolio_date'))} AS d FROM portfolio_holdings)
SELECT sector, sum(coalesce({_plain_number(_strip('weight_pct'))}, 0.0)) AS total_weight_pct
FROM h WHERE d = (SELECT max(d) FROM h) AND sector IS NOT NULL
GROUP BY sector ORDER BY total_weight_pct DESC
"""

DIMENSION_VALUES_SQL = """
SELECT DISTINCT 'fund_house' AS attribute, fund_house AS value FROM fund_master
UNION ALL SELECT DISTINCT 'category', category FROM fund_master
UNION ALL SELECT DISTINCT 'sub_category', sub_category FROM fund_master
UNION ALL SELECT DISTINCT 'risk_category', risk_category FROM fund_master
"""

SIP_INFLOW_TREND_SQL = f"""
SELECT {_month('month')} AS month, sip_inflow_crore FROM sip_monthly
WHERE {_month('month')} BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
ORDER BY 1
"""

FOLIO_TREND_SQL = f"""
SELECT {_month('month')} AS month, total_folios_crore, equity_folios_crore, debt_folios_crore
FROM folio_counts WHERE {_month('month')} IS NOT NULL ORDER BY 1
"""

FEED_ELEMENT_CTES = r"""
feed_el AS (
  SELECT f.requested_code AS scheme_code,
         CASE WHEN regexp_full_match(e.date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(e.date, '%d-%m-%Y') AS DATE) END AS nav_date,
         CASE WHEN regexp_full_match(e.nav, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(e.nav AS DOUBLE) END AS nav,
         f.fetch_id, f.fetched_at
  FROM nav_feeds f, unnest(f.data) AS u(e)
  WHERE f.http_status = 200)
"""

FLATTEN_NAV_FEEDS_SQL = """
SELECT fetch_id, requested_code, meta.scheme_code AS scheme_code,
       coalesce(meta.scheme_name, 'Unknown Scheme') AS scheme_name,
       e.date AS nav_date_text, e.nav AS nav_text
FROM nav_feeds, unnest(data) AS u(e)
"""

INGEST_NAV_FEEDS_SQL = _with(FEED_ELEMENT_CTES) + "\nSELECT * FROM feed_el"

FEED_FETCH_REPORT_SQL = """
SELECT fetch_id, requested_code, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'failed'
            WHEN data IS NULL OR len(data) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(coalesce(len(data), 0) AS INTEGER) AS elements,
       coalesce(meta.scheme_code IS NOT NULL AND meta.scheme_code <> requested_code, false) AS code_mismatch,
       coalesce(meta.scheme_name, 'Unknown Scheme') AS scheme_name
FROM nav_feeds
"""

CLEAN_FEED_NAV_SQL = _with(FEED_ELEMENT_CTES) + """,
v AS (SELECT * FROM feed_el WHERE nav_date IS NOT NULL AND nav IS NOT NULL AND nav > 0),
w AS (
  SELECT scheme_code, nav_date, nav FROM (
    SELECT *, row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY fetched_at DESC, nav DESC) AS rn
    FROM v) WHERE rn = 1),
span AS (SELECT scheme_code, min(nav_date) AS lo, max(nav_date) AS hi FROM w GROUP BY 1),
days AS (SELECT scheme_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT g.scheme_code, g.d AS nav_date, w.nav
FROM days g ASOF JOIN w ON g.scheme_code = w.scheme_code AND g.d >= w.nav_date
"""

STREAM_NAV_FEEDS_SQL = _with(FEED_ELEMENT_CTES) + """,
v AS (SELECT * FROM feed_el WHERE nav_date IS NOT NULL AND nav IS NOT NULL AND nav > 0)
SELECT scheme_code, nav_date, nav, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY fetched_at DESC, nav DESC) AS rn
  FROM v) WHERE rn = 1
"""

_FEED_CODES = """
feed_codes AS (
  SELECT DISTINCT requested_code AS code FROM nav_feeds
  WHERE http_status = 200 AND coalesce(len(data), 0) > 0),
master_codes AS (SELECT DISTINCT amfi_code AS code FROM fund_master)
"""

COLLECT_FEED_CODES_SQL = _with(_FEED_CODES) + "\nSELECT code AS scheme_code FROM feed_codes"

RECONCILE_CODES_SQL = _with(_FEED_CODES) + """
SELECT code AS amfi_code, 'missing' AS kind FROM master_codes WHERE code NOT IN (SELECT code FROM feed_codes)
UNION ALL
SELECT code, 'orphan' FROM feed_codes WHERE code NOT IN (SELECT code FROM master_codes)
"""

COVERAGE_REPORT_SQL = _with(_FEED_CODES) + """
SELECT (SELECT count(*) FROM master_codes) AS master_codes,
       (SELECT count(*) FROM feed_codes) AS feed_codes,
       (SELECT count(*) FROM master_codes WHERE code IN (SELECT code FROM feed_codes)) AS matched,
       (SELECT count(*) FROM master_codes WHERE code NOT IN (SELECT code FROM feed_codes)) AS missing,
       (SELECT count(*) FROM feed_codes WHERE code NOT IN (SELECT code FROM master_codes)) AS orphan,
       CASE WHEN (SELECT count(*) FROM master_codes WHERE code NOT IN (SELECT code FROM feed_codes)) > 0
            THEN 'FAIL' ELSE 'PASS' END AS verdict
"""

STREAM_TRANSACTIONS_SQL = CLEAN_TRANSACTIONS_SQL

STREAM_LATEST_NAV_SQL = _with(CLEAN_NAV_CTES) + """
SELECT amfi_code, d AS nav_date, nav FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY d DESC) AS k FROM nav_win) WHERE k = 1
"""

UPSERT_NAV_CORRECTIONS_SQL = CLEAN_NAV_HISTORY_SQL
EXPORT_NAV_BY_SCHEME_SQL = CLEAN_NAV_HISTORY_SQL

WAREHOUSE_CONSTRAINT_AUDIT_SQL = _with(DIM_CTES, CLEAN_NAV_CTES, CLEAN_TX_CTES, CLEAN_PERF_CTES) + """
SELECT 'dim_fund' AS table_name, 'not_null' AS rule,
       (SELECT count(*) FROM dim_fund WHERE fund_house IS NULL OR category IS NULL OR sub_category IS NULL) AS violations
UNION ALL SELECT 'dim_fund', 'primary_key',
       (SELECT count(*) FROM (SELECT amfi_code FROM dim_fund GROUP BY amfi_code HAVING count(*) > 1))
UNION ALL SELECT 'fact_nav', 'not_null', (SELECT count(*) FROM clean_nav WHERE nav_date IS NULL OR nav IS NULL)
UNION ALL SELECT 'fact_transactions', 'not_null',
       (SELECT count(*) FROM clean_tx WHERE transaction_date IS NULL OR transaction_type IS NULL
          OR amount_inr IS NULL OR kyc_status IS NULL)
UNION ALL SELECT 'fact_nav', 'foreign_key',
       (SELECT count(*) FROM clean_nav WHERE amfi_code NOT IN (SELECT amfi_code FROM dim_fund))
UNION ALL SELECT 'fact_transactions', 'foreign_key',
       (SELECT count(*) FROM clean_tx WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM dim_fund))
UNION ALL SELECT 'fact_performance', 'foreign_key',
       (SELECT count(*) FROM fact_perf WHERE amfi_code NOT IN (SELECT amfi_code FROM dim_fund))
"""

LOAD_WAREHOUSE_SQL = _with(DIM_CTES, CLEAN_NAV_CTES, CLEAN_TX_CTES, CLEAN_PERF_CTES) + """
SELECT 'dim_fund' AS table_name, (SELECT count(*) FROM dim_fund) AS row_count
UNION ALL SELECT 'fact_nav', (SELECT count(*) FROM clean_nav)
UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM clean_tx)
UNION ALL SELECT 'fact_performance', (SELECT count(*) FROM fact_perf)
"""


APPROX_MONTHLY_INVESTORS_SQL = _with(CLEAN_TX_CTES) + """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT investor_id) AS investors
FROM clean_tx GROUP BY 1 ORDER BY 1
"""

SECTOR_TOP_WITH_OTHERS_SQL = f"""
WITH h AS (SELECT *, {_iso_date(_strip('portfolio_date'))} AS d FROM portfolio_holdings),
sa AS (
  SELECT sector, sum(coalesce({_plain_number(_strip('weight_pct'))}, 0.0)) AS total_weight_pct
  FROM h WHERE d = (SELECT max(d) FROM h) AND sector IS NOT NULL GROUP BY sector),
ranked AS (
  SELECT sector, total_weight_pct, row_number() OVER (ORDER BY total_weight_pct DESC, sector) AS rk,
         count(*) OVER () AS g
  FROM sa),
lab AS (SELECT CASE WHEN g <= 7 OR rk <= 6 THEN sector ELSE 'Others' END AS label, total_weight_pct FROM ranked),
agg AS (SELECT label, sum(total_weight_pct) AS total_weight_pct FROM lab GROUP BY label)
SELECT label, total_weight_pct, 100 * total_weight_pct / sum(total_weight_pct) OVER () AS pct FROM agg
"""

RETURN_HISTOGRAM_SQL = _with(RETURNS_CTES) + """,
b AS (SELECT min(daily_return) AS lo, max(daily_return) AS hi, (max(daily_return) - min(daily_return)) / 100 AS w
      FROM fund_returns),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS bin_start, lo + i * w AS bin_end, w, hi
         FROM b, range(1, 101) t(i)),
v AS (SELECT daily_return AS x FROM fund_returns WHERE daily_return IS NOT NULL),
hits AS (
  SELECT bins.bin, count(v.x) AS c FROM bins LEFT JOIN v
    ON (bins.w > 0 AND v.x >= bins.bin_start AND (v.x < bins.bin_end OR (bins.bin = 100 AND v.x = bins.hi)))
    OR (bins.w = 0 AND bins.bin = 1)
  GROUP BY bins.bin)
SELECT bins.bin, bins.bin_start, bins.bin_end, hits.c AS count FROM bins JOIN hits USING (bin)
"""

_TOP_PANEL_CTES = """
hist AS (SELECT n.amfi_code, n.nav_date, n.nav FROM clean_nav n JOIN top5 USING (amfi_code)),
pdates AS (SELECT DISTINCT nav_date FROM hist),
kept0 AS (SELECT nav_date FROM pdates
          WHERE nav_date >= CAST((SELECT max(nav_date) FROM pdates) - INTERVAL 3 YEAR AS DATE)),
kept AS (
  SELECT nav_date FROM kept0 WHERE (SELECT count(*) FROM kept0) >= 2
  UNION ALL SELECT nav_date FROM pdates WHERE (SELECT count(*) FROM kept0) < 2),
grid AS (SELECT f.amfi_code, k.nav_date AS panel_date
         FROM (SELECT DISTINCT amfi_code FROM hist) f CROSS JOIN kept k),
joined AS (
  SELECT g.amfi_code, g.panel_date, h.nav FROM grid g
  LEFT JOIN hist h ON h.amfi_code = g.amfi_code AND h.nav_date = g.panel_date),
fwd AS (
  SELECT *, last_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY panel_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f1
  FROM joined),
panel AS (
  SELECT amfi_code, panel_date,
         coalesce(f1, first_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY panel_date
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS nav
  FROM fwd)
"""

ALIGN_PANEL_SQL = _with(SCORECARD_CTES, CLEAN_NAV_CTES, _TOP_PANEL_CTES) + "\nSELECT * FROM panel"


def _index_growth(pattern: str, label: str) -> str:
    return f"""
  SELECT '{label}' AS series, value_date,
         value / nullif(first_value(value) OVER (ORDER BY value_date), 0) * 100 AS growth
  FROM (
    SELECT value_date,
           coalesce(last_value(v IGNORE NULLS) OVER (ORDER BY value_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    first_value(v IGNORE NULLS) OVER (ORDER BY value_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
    FROM (
      SELECT {_iso_date('index_date')} AS value_date,
             max({_plain_number(_strip("replace(close_value, ',', '')"))}) AS v
      FROM index_levels WHERE regexp_matches(index_name, '{pattern}', 'i')
      GROUP BY 1) d
    WHERE value_date BETWEEN (SELECT min(panel_date) FROM panel) AND (SELECT max(panel_date) FROM panel))
"""


GROWTH_OF_100_SQL = _with(SCORECARD_CTES, CLEAN_NAV_CTES, _TOP_PANEL_CTES) + f"""
SELECT CAST(amfi_code AS VARCHAR) AS series, panel_date AS value_date,
       nav / nullif(first_value(nav) OVER (PARTITION BY amfi_code ORDER BY panel_date), 0) * 100 AS growth
FROM panel
UNION ALL {_index_growth('Nifty 50$', 'Nifty 50')}
UNION ALL {_index_growth('Nifty 100', 'Nifty 100')}
"""

_FUND_METRIC_CTES = f"""
priced AS (
  SELECT DISTINCT amfi_code, fund_house, sub_category, benchmark, expense_ratio_pct FROM fund_master
  WHERE amfi_code IN (SELECT amfi_code FROM clean_nav)),
ends AS (SELECT amfi_code, max(nav_date) AS e FROM clean_nav GROUP BY amfi_code),
horizons AS (SELECT unnest([1, 3, 5]) AS y),
windows AS (
  SELECT n.amfi_code, h.y, count(*) AS cnt, arg_min(n.nav, n.nav_date) AS first_nav,
         arg_max(n.nav, n.nav_date) AS last_nav
  FROM clean_nav n JOIN ends USING (amfi_code), horizons h
  WHERE n.nav_date >= CAST(ends.e - h.y * INTERVAL 1 YEAR AS DATE)
  GROUP BY n.amfi_code, h.y),
cagr AS (
  SELECT amfi_code,
         max(CASE WHEN cnt >= 2 THEN (pow(last_nav / first_nav, 1.0 / y) - 1) * 100 END) FILTER (WHERE y = 1) AS cagr_1yr_pct,
         max(CASE WHEN cnt >= 2 THEN (pow(last_nav / first_nav, 1.0 / y) - 1) * 100 END) FILTER (WHERE y = 3) AS cagr_3yr_pct,
         max(CASE WHEN cnt >= 2 THEN (pow(last_nav / first_nav, 1.0 / y) - 1) * 100 END) FILTER (WHERE y = 5) AS cagr_5yr_pct
  FROM windows GROUP BY amfi_code),
dd AS (
  SELECT *, nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date ROWS UNBOUNDED PRECEDING) - 1 AS drawdown
  FROM fund_returns),
riskm AS (SELECT amfi_code, {_RATIOS}, min(drawdown) * 100 AS max_drawdown_pct FROM dd GROUP BY amfi_code)
"""

FUND_RISK_REPORT_SQL = _with(RETURNS_CTES, _FUND_METRIC_CTES) + f""",
nidx_parsed AS (
  SELECT lower({_strip('index_name')}) AS nm, {_iso_date('index_date')} AS index_date,
         {_plain_number(_strip("replace(close_value, ',', '')"))} AS close
  FROM index_levels),
nidx_day AS (
  SELECT nm, index_date, max(close) AS close FROM nidx_parsed
  WHERE nm IS NOT NULL AND index_date IS NOT NULL GROUP BY 1, 2),
nidx_filled AS (
  SELECT nm, index_date, last_value(close IGNORE NULLS) OVER (PARTITION BY nm ORDER BY index_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close FROM nidx_day),
nidx_obs AS (
  SELECT nm, index_date, row_number() OVER (PARTITION BY nm ORDER BY index_date) AS rn,
         close / lag(close) OVER (PARTITION BY nm ORDER BY index_date) - 1 AS x
  FROM nidx_filled WHERE close IS NOT NULL),
pairs AS (
  SELECT p.amfi_code, r.daily_return AS y, i.x
  FROM priced p JOIN fund_returns r USING (amfi_code)
  JOIN nidx_obs i ON i.rn > 1 AND i.nm = lower({_strip('p.benchmark')}) AND i.index_date = r.nav_date),
fit AS (
  SELECT amfi_code, count(*) AS n, var_samp(x) AS vx, regr_slope(y, x) AS slope,
         regr_intercept(y, x) AS intercept FROM pairs GROUP BY amfi_code)
SELECT p.amfi_code, p.fund_house, p.sub_category, p.benchmark,
       c.cagr_1yr_pct, c.cagr_3yr_pct, c.cagr_5yr_pct, m.sharpe_ratio, m.sortino_ratio, m.max_drawdown_pct,
       CASE WHEN f.n >= 30 AND f.vx > 0 THEN round(f.intercept * 252 * 100, 4) END AS alpha_pct,
       CASE WHEN f.n >= 30 AND f.vx > 0 THEN round(f.slope, 4) END AS beta
FROM priced p LEFT JOIN cagr c USING (amfi_code) LEFT JOIN riskm m USING (amfi_code)
LEFT JOIN fit f USING (amfi_code)
"""

COMPUTED_FUND_SCORECARD_SQL = _with(RETURNS_CTES, _FUND_METRIC_CTES, NIFTY100_CTES) + f""",
fit AS (
  SELECT r.amfi_code, count(*) AS n, var_samp(i.r) AS vx, regr_intercept(r.daily_return, i.r) AS intercept
  FROM fund_returns r JOIN n100_returns i ON i.index_date = r.nav_date GROUP BY r.amfi_code),
metrics AS (
  SELECT p.amfi_code, c.cagr_3yr_pct AS return_3yr_pct, m.sharpe_ratio,
         CASE WHEN f.n >= 30 AND f.vx > 0 THEN round(f.intercept * 252 * 100, 4) END AS alpha,
         CASE WHEN p.expense_ratio_pct < 0.1 THEN 0.1 WHEN p.expense_ratio_pct > 2.5 THEN 2.5
              ELSE p.expense_ratio_pct END AS expense_ratio_pct,
         m.max_drawdown_pct
  FROM priced p LEFT JOIN cagr c USING (amfi_code) LEFT JOIN riskm m USING (amfi_code)
  LEFT JOIN fit f USING (amfi_code)),
ranked AS (
  SELECT *, {_pct_rank('return_3yr_pct')} AS r1, {_pct_rank('sharpe_ratio')} AS r2,
         {_pct_rank('alpha')} AS r3, {_pct_rank('expense_ratio_pct', descending=True)} AS r4,
         {_pct_rank('max_drawdown_pct')} AS r5
  FROM metrics)
SELECT amfi_code, return_3yr_pct, sharpe_ratio, alpha, expense_ratio_pct, max_drawdown_pct,
       100 * (0.30 * coalesce(r1, 0.5) + 0.25 * coalesce(r2, 0.5) + 0.20 * coalesce(r3, 0.5)
              + 0.15 * coalesce(r4, 0.5) + 0.10 * coalesce(r5, 0.5)) AS fund_score
FROM ranked ORDER BY round(fund_score, 6) DESC, amfi_code
"""


CATEGORY_INFLOW_MATRIX_SQL = f"""
PIVOT (
  SELECT category, strftime(m, '%Y-%m') AS month_label, net_inflow_crore
  FROM (SELECT category, {_month('month')} AS m, net_inflow_crore FROM category_flows)
  WHERE m IS NOT NULL)
ON month_label USING max(net_inflow_crore) GROUP BY category ORDER BY category
"""

INVESTOR_HOLDINGS_SQL = _with(CLEAN_NAV_CTES, CLEAN_TX_CTES) + """,
once AS (
  SELECT DISTINCT txn_ref, investor_id, amfi_code, transaction_date, transaction_type, amount_inr FROM clean_tx
  WHERE transaction_type IN ('SIP', 'Lumpsum', 'Redemption') AND amfi_code IS NOT NULL),
final AS (SELECT amfi_code, arg_max(nav, nav_date) AS last_nav FROM clean_nav GROUP BY amfi_code),
priced AS (
  SELECT o.*, c.nav, CASE transaction_type WHEN 'Redemption' THEN -1 ELSE 1 END AS way
  FROM once o ASOF LEFT JOIN clean_nav c ON o.amfi_code = c.amfi_code AND o.transaction_date >= c.nav_date)
SELECT investor_id, p.amfi_code, round(coalesce(sum(way * CAST(amount_inr AS DOUBLE) / nav), 0), 4) AS units,
       coalesce(sum(amount_inr) FILTER (way = 1), 0) AS invested_inr,
       coalesce(sum(amount_inr) FILTER (way = -1), 0) AS redeemed_inr,
       round(coalesce(sum(way * CAST(amount_inr AS DOUBLE) / nav), 0) * any_value(last_nav), 2) AS current_value_inr,
       count(*) FILTER (nav IS NULL) AS unpriced_count
FROM priced p LEFT JOIN final f ON p.amfi_code = f.amfi_code
GROUP BY investor_id, p.amfi_code
"""

PORTFOLIO_CHANGES_SQL = f"""
WITH h AS (
  SELECT DISTINCT amfi_code, {_iso_date('portfolio_date')} AS d, stock_symbol, {_plain_number(_strip('weight_pct'))} AS w
  FROM portfolio_holdings WHERE {_iso_date('portfolio_date')} IS NOT NULL),
dates AS (
  SELECT amfi_code, d, lag(d) OVER (PARTITION BY amfi_code ORDER BY d) AS before
  FROM (SELECT DISTINCT amfi_code, d FROM h)),
later AS (SELECT h.*, before FROM h JOIN dates USING (amfi_code, d) WHERE before IS NOT NULL),
earlier AS (
  SELECT h.amfi_code, dates.d, stock_symbol, w, before
  FROM h JOIN dates ON h.amfi_code = dates.amfi_code AND h.d = dates.before)
SELECT amfi_code, coalesce(l.before, e.before) AS previous_date, d AS portfolio_date, stock_symbol,
       CASE WHEN e.before IS NULL THEN 'entered' WHEN l.before IS NULL THEN 'exited' ELSE 'held' END AS change,
       CASE WHEN e.before IS NULL THEN 0 ELSE e.w END AS weight_before_pct,
       CASE WHEN l.before IS NULL THEN 0 ELSE l.w END AS weight_after_pct,
       CASE WHEN l.before IS NULL THEN 0 ELSE l.w END - CASE WHEN e.before IS NULL THEN 0 ELSE e.w END AS weight_change_pct
FROM later l FULL JOIN earlier e USING (amfi_code, d, stock_symbol)
"""

ROLLING_RETURNS_SQL = _with(CLEAN_NAV_CTES) + """,
periods AS (
  SELECT e.amfi_code, y, e.nav AS fin, s.nav AS ini, (pow(e.nav / s.nav, 1.0 / y) - 1) * 100 AS r
  FROM clean_nav e, (VALUES (1), (3), (5)) AS years(y), clean_nav s
  WHERE s.amfi_code = e.amfi_code AND s.nav_date = CAST(e.nav_date - to_years(y) AS DATE))
SELECT amfi_code, CAST(y AS INTEGER) AS horizon_years, count(*) AS periods, min(r) AS min_return_pct,
       avg(r) AS avg_return_pct, max(r) AS max_return_pct, 100.0 * count(*) FILTER (fin < ini) / count(*) AS loss_pct
FROM periods GROUP BY amfi_code, y
"""

FEED_PRICE_DIFFERENCES_SQL = _with(CLEAN_NAV_CTES, FEED_ELEMENT_CTES) + """,
f AS (
  SELECT scheme_code AS amfi_code, nav_date, max_by(nav, (fetched_at, nav)) AS nav
  FROM feed_el WHERE nav_date IS NOT NULL AND nav > 0 GROUP BY scheme_code, nav_date),
span AS (
  SELECT a.amfi_code, greatest(a.lo, b.lo) AS lo, least(a.hi, b.hi) AS hi
  FROM (SELECT amfi_code, min(nav_date) AS lo, max(nav_date) AS hi FROM f GROUP BY amfi_code) a
  JOIN (SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM nav_win GROUP BY amfi_code) b ON a.amfi_code = b.amfi_code),
both_sides AS (
  SELECT coalesce(f.amfi_code, h.amfi_code) AS amfi_code, coalesce(f.nav_date, h.d) AS nav_date, f.nav AS feed_nav, h.nav AS history_nav
  FROM f FULL JOIN nav_win h ON f.amfi_code = h.amfi_code AND f.nav_date = h.d)
SELECT b.amfi_code, nav_date, CASE WHEN history_nav IS NULL THEN 'feed_only' WHEN feed_nav IS NULL THEN 'history_only' ELSE 'price' END AS kind,
       feed_nav, history_nav
FROM both_sides b JOIN span s ON b.amfi_code = s.amfi_code
WHERE nav_date BETWEEN lo AND hi AND feed_nav IS DISTINCT FROM history_nav
"""


NAV_REVISIONS_SQL = _with(CLEAN_NAV_CTES) + """,
moments AS (SELECT DISTINCT amfi_code, d, ingested_at AS t FROM nav_valid),
known AS (
  SELECT m.amfi_code, m.d, m.t, max_by(v.nav, (v.ingested_at, v.nav)) AS nav
  FROM moments m JOIN nav_valid v ON v.amfi_code = m.amfi_code AND v.d = m.d AND v.ingested_at <= m.t
  GROUP BY m.amfi_code, m.d, m.t),
changed AS (SELECT * FROM known QUALIFY nav IS DISTINCT FROM lag(nav) OVER (PARTITION BY amfi_code, d ORDER BY t))
SELECT amfi_code, d AS nav_date, CAST(row_number() OVER w AS INTEGER) AS revision, nav, t AS known_from, lead(t) OVER w AS known_until
FROM changed WINDOW w AS (PARTITION BY amfi_code, d ORDER BY t)
"""

INVESTOR_SECTOR_EXPOSURE_SQL = "WITH positions AS (" + INVESTOR_HOLDINGS_SQL + f"""),
stocks AS (
  SELECT amfi_code, coalesce(sector, 'Unknown') AS sector, {_plain_number(_strip('weight_pct'))} AS w
  FROM (SELECT DISTINCT * FROM portfolio_holdings WHERE {_iso_date('portfolio_date')} IS NOT NULL)
  QUALIFY portfolio_date = max(portfolio_date) OVER (PARTITION BY amfi_code)),
shares AS (SELECT amfi_code, sector, w / sum(w) OVER (PARTITION BY amfi_code) AS part FROM stocks WHERE w > 0),
valued AS (
  SELECT investor_id, coalesce(sector, 'Unknown') AS sector, sum(current_value_inr * coalesce(part, 1)) AS value_inr
  FROM positions LEFT JOIN shares USING (amfi_code) WHERE current_value_inr > 0 GROUP BY ALL)
SELECT *, 100 * value_inr / sum(value_inr) OVER (PARTITION BY investor_id) AS share_pct FROM valued
"""


def reference_queries() -> dict[str, str]:
    """Query name to its reference SQL."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
