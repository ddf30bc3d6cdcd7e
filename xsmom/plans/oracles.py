"""DuckDB SQL that states the result of the jobs independently of Spark.

Each statement runs over the raw tables registered as views under their own
names (``stock_returns``, ``factor_returns``, ``sector_returns_wide``,
``return_corrections``, ``securities``). They are written straight from the
definitions of the jobs, with plain window functions and joins, and serve as
a cross-check of the Spark plans on small data.

Shared pieces are common table expressions named for what they compute.
"""

from __future__ import annotations

# The thirty sector columns of the wide feed, in table order.
SECTOR_COLUMNS = (
    "agri mining oil utilities telecom media retail wholesale food drinks tobacco apparel household "
    "health pharma chemicals textiles building steel machinery electrical autos aero shipping transport "
    "software hardware banks insurance realestate"
).split()

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _month_ok(x: str) -> str:
    return f"coalesce(regexp_matches({_trim(x)}, '^[0-9]{{4}}(0[1-9]|1[0-2])$'), false)"


def _period(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN {_month_ok(x)} THEN make_date(CAST(substr({t}, 1, 4) AS INTEGER), CAST(substr({t}, 5, 2) AS INTEGER), 1) END"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '' OR lower({_trim(x)}) = 'nan')"


def _strict(x: str) -> str:
    body = f"replace({_trim(x)}, '%', '')"
    return f"CASE WHEN NOT {_missing(x)} AND regexp_matches({body}, '{_DECIMAL}') THEN CAST({body} AS DOUBLE) / 100 END"


def _strict_bad(x: str) -> str:
    body = f"replace({_trim(x)}, '%', '')"
    return f"(NOT {_missing(x)} AND NOT regexp_matches({body}, '{_DECIMAL}'))"


def _suffix_stem(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN suffix({t}, '%') THEN substr({t}, 1, length({t}) - 1) ELSE {t} END"


def _suffix(x: str) -> str:
    t, stem = _trim(x), _suffix_stem(x)
    value = f"CASE WHEN suffix({t}, '%') THEN CAST({stem} AS DOUBLE) / 100 ELSE CAST({stem} AS DOUBLE) END"
    return f"CASE WHEN NOT {_missing(x)} AND regexp_matches({stem}, '{_DECIMAL}') THEN {value} END"


def _suffix_bad(x: str) -> str:
    return f"(NOT {_missing(x)} AND NOT regexp_matches({_suffix_stem(x)}, '{_DECIMAL}'))"


# ----------------------------------------------------------------- stock panel

CLEAN_STOCK_PANEL = f"""
stock_rows AS (
  SELECT universe_id, asset_id, {_period('mdate')} AS period, ret AS ret_text, loaded_at
  FROM stock_returns WHERE {_month_ok('mdate')}
),
stock_panel AS (
  SELECT universe_id, asset_id, period, {_strict('ret_text')} AS ret, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY universe_id, asset_id, period
                                     ORDER BY loaded_at DESC, ret_text DESC NULLS LAST) AS rn
        FROM stock_rows)
  WHERE rn = 1
)"""

STOCK_SIGNALS = f"""{CLEAN_STOCK_PANEL},
stock_calendar AS (
  SELECT universe_id, period, row_number() OVER (PARTITION BY universe_id ORDER BY period) AS period_idx
  FROM (SELECT DISTINCT universe_id, period FROM stock_panel)
),
stock_signals AS (
  SELECT p.universe_id, p.asset_id, p.period, c.period_idx, p.ret,
         CASE WHEN count(p.ret) OVER w = 12 THEN avg(p.ret) OVER w END AS signal
  FROM stock_panel p JOIN stock_calendar c ON p.universe_id = c.universe_id AND p.period = c.period
  WINDOW w AS (PARTITION BY p.universe_id, p.asset_id ORDER BY c.period_idx RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)
)"""

STOCK_TOP_BOTTOM_15 = f"""{STOCK_SIGNALS},
defined AS (SELECT *, round(signal, 12) AS s FROM stock_signals WHERE signal IS NOT NULL),
broad_months AS (SELECT universe_id, period FROM defined GROUP BY universe_id, period HAVING count(*) >= 30),
ordered AS (
  SELECT d.*,
         row_number() OVER (PARTITION BY d.universe_id, d.period ORDER BY d.s DESC, d.asset_id) AS from_top,
         row_number() OVER (PARTITION BY d.universe_id, d.period ORDER BY d.s ASC, d.asset_id) AS from_bottom
  FROM defined d JOIN broad_months b ON d.universe_id = b.universe_id AND d.period = b.period
),
legs AS (
  SELECT universe_id, period, asset_id, signal, ret, from_top <= 15 AS is_winner, from_bottom <= 15 AS is_loser
  FROM ordered WHERE from_top <= 15 OR from_bottom <= 15
)"""

STOCK_SPREAD_SERIES = f"""{STOCK_TOP_BOTTOM_15},
leg_means AS (
  SELECT universe_id, period,
         avg(CASE WHEN is_winner THEN ret END) AS winner, avg(CASE WHEN is_loser THEN ret END) AS loser
  FROM legs GROUP BY universe_id, period
),
series AS (
  SELECT universe_id, period, winner, loser, winner - loser AS spread
  FROM leg_means WHERE winner IS NOT NULL AND loser IS NOT NULL
)"""

CLEAN_FACTORS = f"""
factor_rows AS (
  SELECT universe_id, {_period('mdate')} AS period, rf AS rf_text, mkt_rf AS mkt_text, loaded_at
  FROM factor_returns WHERE {_month_ok('mdate')}
),
factors AS (
  SELECT universe_id, period, row_number() OVER (PARTITION BY universe_id ORDER BY period) AS period_idx,
         {_strict('rf_text')} AS rf, {_strict('mkt_text')} AS mkt_rf
  FROM (SELECT *, row_number() OVER (PARTITION BY universe_id, period
                                     ORDER BY loaded_at DESC, rf_text DESC NULLS LAST, mkt_text DESC NULLS LAST) AS rn
        FROM factor_rows)
  WHERE rn = 1
)"""


def _spread_study(series: str, factors: str, lags: int = 6) -> str:
    """Coverage, Sharpe ratio and the market regression with both error kinds."""
    lag_cols = ", ".join(f"lag(ga, {i}) OVER w AS ga{i}, lag(gb, {i}) OVER w AS gb{i}" for i in range(1, lags + 1))

    def var(g: str) -> str:
        terms = " + ".join(f"{1 - i / (lags + 1)!r} * coalesce(sum({g} * {g}{i}), 0)" for i in range(1, lags + 1))
        return f"sum({g} * {g}) + 2 * ({terms})"

    return f"""
spread_stats AS (
  SELECT universe_id, min(period) AS first_period, max(period) AS last_period, count(spread) AS n_obs,
         avg(spread) AS mean, stddev_samp(spread) AS sd
  FROM {series} GROUP BY universe_id
),
reg_sample AS (
  SELECT s.universe_id, s.period, s.spread AS y, f.mkt_rf AS x
  FROM {series} s JOIN {factors} f ON s.universe_id = f.universe_id AND s.period = f.period
  WHERE f.mkt_rf IS NOT NULL
),
reg_moments AS (
  SELECT universe_id, count(*) AS n, avg(x) AS xbar, avg(y) AS ybar, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy
  FROM reg_sample GROUP BY universe_id
),
reg_fit AS (
  SELECT *, CASE WHEN n >= 3 AND sxx > 0 THEN sxy / sxx END AS beta,
         ybar - (CASE WHEN n >= 3 AND sxx > 0 THEN sxy / sxx END) * xbar AS alpha
  FROM reg_moments
),
influence AS (
  SELECT r.universe_id, r.period, r.y - f.alpha - f.beta * r.x AS e,
         (r.x - f.xbar) * (r.y - f.alpha - f.beta * r.x) / f.sxx AS gb,
         (r.y - f.alpha - f.beta * r.x) / f.n - f.xbar * ((r.x - f.xbar) * (r.y - f.alpha - f.beta * r.x) / f.sxx) AS ga
  FROM reg_sample r JOIN reg_fit f ON r.universe_id = f.universe_id
),
lagged AS (
  SELECT *, {lag_cols} FROM influence WINDOW w AS (PARTITION BY universe_id ORDER BY period)
),
errors AS (
  SELECT universe_id, sum(e * e) AS ssr, {var('ga')} AS var_a, {var('gb')} AS var_b FROM lagged GROUP BY universe_id
)
SELECT st.universe_id, st.first_period, st.last_period, st.n_obs, st.mean, st.sd,
       CASE WHEN st.sd <> 0 THEN st.mean / st.sd END AS sharpe,
       CASE WHEN st.sd <> 0 THEN st.mean / st.sd * sqrt(12) END AS sharpe_annual,
       f.alpha, f.beta, 12 * f.alpha AS alpha_annual,
       CASE WHEN f.beta IS NOT NULL THEN sqrt(e.ssr / (f.n - 2) * (1.0 / f.n + f.xbar * f.xbar / f.sxx)) END AS se_alpha,
       CASE WHEN f.beta IS NOT NULL THEN sqrt(e.ssr / (f.n - 2) / f.sxx) END AS se_beta,
       CASE WHEN f.beta IS NOT NULL THEN sqrt(e.var_a) END AS hac_se_alpha,
       CASE WHEN f.beta IS NOT NULL THEN sqrt(e.var_b) END AS hac_se_beta
FROM spread_stats st LEFT JOIN reg_fit f ON st.universe_id = f.universe_id
LEFT JOIN errors e ON st.universe_id = e.universe_id"""


def _wealth(series: str, factors: str, funded: bool) -> str:
    ls = "spread + rf" if funded else "spread"
    return f"""
wealth_months AS (
  SELECT s.universe_id, s.period, s.winner, s.loser, s.spread, f.rf, f.mkt_rf
  FROM {series} s JOIN {factors} f ON s.universe_id = f.universe_id AND s.period = f.period
),
strategy_rows AS (
  SELECT universe_id, 'winner' AS strategy, period, winner AS ret FROM wealth_months
  UNION ALL SELECT universe_id, 'loser', period, loser FROM wealth_months
  UNION ALL SELECT universe_id, 'long_short', period, {ls} FROM wealth_months
  UNION ALL SELECT universe_id, 'market', period, mkt_rf + rf FROM wealth_months
),
growth AS (SELECT *, CASE WHEN ret >= -1 THEN 1 + ret END AS g FROM strategy_rows),
curves AS (
  SELECT *, CASE WHEN g IS NOT NULL THEN product(g) OVER (PARTITION BY universe_id, strategy ORDER BY period
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS wealth
  FROM growth
),
based AS (
  SELECT *, first_value(wealth) OVER (PARTITION BY universe_id, strategy ORDER BY period
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS base
  FROM curves
)
SELECT universe_id, strategy, period, ret, wealth, CASE WHEN base <> 0 THEN wealth / base END AS rebased FROM based"""


# Deepest fall of every curve in a view ``wealth`` (universe_id, strategy, period, rebased).
WEALTH_DRAWDOWN = """
curve AS (SELECT universe_id, strategy, period, rebased AS v FROM wealth WHERE rebased IS NOT NULL),
peaks AS (
  SELECT *, max(v) OVER (PARTITION BY universe_id, strategy ORDER BY period
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM curve
),
marked AS (
  SELECT *, CASE WHEN peak <> 0 THEN v / peak - 1 END AS dd,
         max(CASE WHEN v >= peak THEN period END) OVER (PARTITION BY universe_id, strategy ORDER BY period
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_at
  FROM peaks
),
deepest AS (
  SELECT *, row_number() OVER (PARTITION BY universe_id, strategy ORDER BY dd, period) AS k
  FROM marked WHERE dd IS NOT NULL
)
SELECT d.universe_id, d.strategy, d.dd AS max_drawdown,
       CASE WHEN d.dd < 0 THEN d.peak_at END AS peak_period,
       CASE WHEN d.dd < 0 THEN d.peak END AS peak_wealth,
       CASE WHEN d.dd < 0 THEN d.period END AS trough_period,
       CASE WHEN d.dd < 0 THEN d.v END AS trough_wealth,
       CASE WHEN d.dd < 0 THEN (SELECT min(c.period) FROM curve c
                                WHERE c.universe_id = d.universe_id AND c.strategy = d.strategy
                                  AND c.period > d.period AND c.v >= d.peak) END AS recovery_period
FROM deepest d WHERE k = 1"""

def _rank_persistence(signals: str, asset: str) -> str:
    """Spearman correlation of the signals in view ``signals`` with the previous universe month's,
    over the assets (column ``asset``) defined in both months."""
    return f"""
pairs AS (
  SELECT a.universe_id, a.period, round(a.signal, 12) AS s_now, round(b.signal, 12) AS s_prev
  FROM {signals} a JOIN {signals} b
    ON a.universe_id = b.universe_id AND a.{asset} = b.{asset} AND b.period_idx = a.period_idx - 1
  WHERE a.signal IS NOT NULL AND b.signal IS NOT NULL
),
ranked AS (
  SELECT universe_id, period,
         rank() OVER (PARTITION BY universe_id, period ORDER BY s_now)
           + (count(*) OVER (PARTITION BY universe_id, period, s_now) - 1) / 2.0 AS r_now,
         rank() OVER (PARTITION BY universe_id, period ORDER BY s_prev)
           + (count(*) OVER (PARTITION BY universe_id, period, s_prev) - 1) / 2.0 AS r_prev
  FROM pairs
)
SELECT universe_id, period, count(*) AS n_pairs,
       CASE WHEN var_samp(r_now) > 0 AND var_samp(r_prev) > 0 THEN corr(r_now, r_prev) END AS rank_corr
FROM ranked GROUP BY universe_id, period"""


# ---------------------------------------------------------------- sector panel

_SECTOR_UNION = "\n  UNION ALL ".join(
    f"SELECT universe_id, period, period_idx, '{c}' AS asset, {i + 1} AS asset_ord, {_strict(c)} AS ret FROM kept_months"
    for i, c in enumerate(SECTOR_COLUMNS)
)

CLEAN_SECTOR_PANEL = f"""
wide_rows AS (SELECT *, {_period('mdate')} AS period FROM sector_returns_wide WHERE {_month_ok('mdate')}),
latest_rows AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM wide_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY universe_id, period))
),
single_months AS (SELECT universe_id, period FROM latest_rows GROUP BY universe_id, period HAVING count(*) = 1),
kept_months AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.universe_id ORDER BY l.period) AS period_idx
  FROM latest_rows l JOIN single_months m ON l.universe_id = m.universe_id AND l.period = m.period
),
sector_panel AS (
  {_SECTOR_UNION}
),
sector_factors AS (
  SELECT universe_id, period, period_idx, {_strict('rf')} AS rf, {_strict('mkt_rf')} AS mkt_rf FROM kept_months
),
sector_signals AS (
  SELECT *, CASE WHEN count(ret) OVER w = 12 THEN avg(ret) OVER w END AS signal
  FROM sector_panel
  WINDOW w AS (PARTITION BY universe_id, asset ORDER BY period_idx RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING)
)"""

SECTOR_FIRST_RANK_LEGS = f"""{CLEAN_SECTOR_PANEL},
first_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY universe_id, period ORDER BY round(signal, 12), asset_ord) AS rnk
  FROM sector_signals WHERE signal IS NOT NULL
),
first_legs AS (
  SELECT universe_id, period,
         avg(CASE WHEN rnk >= 16 THEN ret END) AS winner, avg(CASE WHEN rnk <= 15 THEN ret END) AS loser
  FROM first_ranks GROUP BY universe_id, period
),
leg_excess AS (
  SELECT l.universe_id, l.period, l.winner, l.loser, f.rf, l.winner - f.rf AS winner_excess, l.loser - f.rf AS loser_excess
  FROM first_legs l LEFT JOIN sector_factors f ON l.universe_id = f.universe_id AND l.period = f.period
)"""


def _leg_study(leg: str) -> str:
    return f"""WITH {SECTOR_FIRST_RANK_LEGS}
SELECT universe_id, count({leg}_excess) AS n_months, avg({leg}_excess) AS mean_excess, stddev_samp({leg}_excess) AS sd_excess,
       CASE WHEN stddev_samp({leg}_excess) <> 0 THEN avg({leg}_excess) / stddev_samp({leg}_excess) END AS sharpe,
       CASE WHEN stddev_samp({leg}_excess) <> 0 THEN avg({leg}_excess) / stddev_samp({leg}_excess) * sqrt(12) END AS sharpe_annual
FROM leg_excess GROUP BY universe_id"""


SECTOR_TOP_BOTTOM_SERIES = f"""{CLEAN_SECTOR_PANEL},
sdefined AS (SELECT *, round(signal, 12) AS s FROM sector_signals WHERE signal IS NOT NULL),
sbroad AS (SELECT universe_id, period FROM sdefined GROUP BY universe_id, period HAVING count(*) >= 30),
sordered AS (
  SELECT d.*,
         row_number() OVER (PARTITION BY d.universe_id, d.period ORDER BY d.s DESC, d.asset_ord) AS from_top,
         row_number() OVER (PARTITION BY d.universe_id, d.period ORDER BY d.s ASC, d.asset_ord) AS from_bottom
  FROM sdefined d JOIN sbroad b ON d.universe_id = b.universe_id AND d.period = b.period
),
smeans AS (
  SELECT universe_id, period, avg(CASE WHEN from_top <= 15 THEN ret END) AS winner,
         avg(CASE WHEN from_bottom <= 15 THEN ret END) AS loser
  FROM sordered GROUP BY universe_id, period
),
sseries AS (SELECT universe_id, period, winner, loser, winner - loser AS spread FROM smeans
            WHERE winner IS NOT NULL AND loser IS NOT NULL)"""

SECTOR_RANK_MATRIX = f"""{CLEAN_SECTOR_PANEL},
complete_months AS (
  SELECT universe_id, period FROM sector_signals GROUP BY universe_id, period HAVING count(signal) = count(*)
),
matrix AS (
  SELECT s.universe_id, s.period, s.asset, s.asset_ord, s.signal,
         rank() OVER (PARTITION BY s.universe_id, s.period ORDER BY round(s.signal, 12)) AS rank_min
  FROM sector_signals s JOIN complete_months c ON s.universe_id = c.universe_id AND s.period = c.period
),
flagged AS (SELECT *, rank_min > 15 AS is_long FROM matrix)"""

SECTOR_AVERAGE_RANK_SPREAD = f"""{CLEAN_SECTOR_PANEL},
min_ranks AS (
  SELECT *, rank() OVER (PARTITION BY universe_id, period ORDER BY round(signal, 12)) AS rmin,
         count(*) OVER (PARTITION BY universe_id, period, round(signal, 12)) AS ties
  FROM sector_signals WHERE signal IS NOT NULL
),
avg_legs AS (
  SELECT universe_id, period,
         avg(CASE WHEN rmin + (ties - 1) / 2.0 >= 16 THEN ret END) - avg(CASE WHEN rmin + (ties - 1) / 2.0 <= 15 THEN ret END) AS spread
  FROM min_ranks GROUP BY universe_id, period
),
year_months AS (
  SELECT f.universe_id, f.period, a.spread, f.mkt_rf,
         row_number() OVER (PARTITION BY f.universe_id ORDER BY f.period) AS pos
  FROM sector_factors f LEFT JOIN avg_legs a ON f.universe_id = a.universe_id AND f.period = a.period
  WHERE year(f.period) = 2009
),
runs AS (
  SELECT *, CASE WHEN count(spread) OVER w = 3 THEN sum(spread) OVER w END AS rolling_sum
  FROM year_months WINDOW w AS (PARTITION BY universe_id ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
worst AS (
  SELECT universe_id, rolling_sum AS window_sum, period AS window_end, pos AS end_pos FROM (
    SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY rolling_sum, period) AS k
    FROM runs WHERE rolling_sum IS NOT NULL) WHERE k = 1
)"""


# ------------------------------------------------------------------- queries


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB statement giving that job's rows."""
    q: dict[str, str] = {}
    q["ingest_stock_returns"] = f"WITH {CLEAN_STOCK_PANEL}\nSELECT * FROM stock_panel"
    q["stock_return_quarantine"] = f"""
SELECT universe_id, asset_id, mdate, ret, loaded_at,
       CASE WHEN NOT {_month_ok('mdate')} THEN 'bad_month' ELSE 'bad_return' END AS reason
FROM stock_returns WHERE NOT {_month_ok('mdate')} OR {_strict_bad('ret')}"""
    q["stock_load_counts"] = f"""
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE {_month_ok('mdate')}) AS rows_kept,
       count(*) FILTER (WHERE NOT {_month_ok('mdate')}) AS rows_bad_month,
       count(*) FILTER (WHERE {_month_ok('mdate')} AND {_strict_bad('ret')}) AS rows_bad_return,
       count(*) FILTER (WHERE NOT {_month_ok('mdate')} OR {_strict_bad('ret')}) AS rows_quarantined
FROM stock_returns"""
    q["ingest_factor_returns"] = f"WITH {CLEAN_FACTORS}\nSELECT * FROM factors"
    q["parse_percent_strict"] = f"SELECT ret, {_strict('ret')} AS value, {_strict_bad('ret')} AS bad FROM (SELECT DISTINCT ret FROM stock_returns WHERE ret IS NOT NULL)"
    q["parse_percent_coerce"] = f"SELECT ret, {_strict('ret')} AS value FROM (SELECT DISTINCT ret FROM stock_returns WHERE ret IS NOT NULL)"
    q["parse_percent_suffix"] = f"SELECT ret, {_suffix('ret')} AS value, {_suffix_bad('ret')} AS bad FROM (SELECT DISTINCT ret FROM stock_returns WHERE ret IS NOT NULL)"
    q["parse_month"] = f"""SELECT mdate, {_period('mdate')} AS period, last_day({_period('mdate')}) AS month_end, NOT {_month_ok('mdate')} AS bad
FROM (SELECT DISTINCT mdate FROM stock_returns WHERE mdate IS NOT NULL)"""
    q["duplicate_key_check"] = f"""
SELECT universe_id, asset_id, {_period('mdate')} AS period, count(*) AS n_rows,
       count(DISTINCT coalesce(ret, chr(0) || 'null')) AS n_texts,
       count(DISTINCT coalesce(ret, chr(0) || 'null')) > 1 AS conflicting
FROM stock_returns WHERE {_month_ok('mdate')}
GROUP BY universe_id, asset_id, {_period('mdate')} HAVING count(*) > 1"""
    q["universe_quality_report"] = f"""WITH {CLEAN_STOCK_PANEL},
raw_counts AS (
  SELECT universe_id, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT {_month_ok('mdate')}) AS bad_month_rows,
         count(*) FILTER (WHERE {_month_ok('mdate')} AND {_strict_bad('ret')}) AS bad_return_rows,
         count(*) FILTER (WHERE {_month_ok('mdate')} AND {_missing('ret')}) AS missing_rows
  FROM stock_returns GROUP BY universe_id
),
cell_counts AS (
  SELECT universe_id, count(*) AS cells, count(*) FILTER (WHERE ret IS NULL) AS null_cells,
         count(DISTINCT asset_id) AS assets, min(period) AS first_period, max(period) AS last_period
  FROM stock_panel GROUP BY universe_id
)
SELECT r.universe_id, raw_rows, bad_month_rows, bad_return_rows, missing_rows,
       coalesce(cells, 0) AS cells, coalesce(null_cells, 0) AS null_cells, coalesce(assets, 0) AS assets,
       first_period, last_period
FROM raw_counts r LEFT JOIN cell_counts c ON r.universe_id = c.universe_id"""
    q["universe_size"] = f"""WITH {CLEAN_STOCK_PANEL}
SELECT universe_id, period, count(DISTINCT asset_id) AS n_month,
       count(DISTINCT CASE WHEN ret IS NOT NULL THEN asset_id END) AS n_returns,
       max(n_universe) AS n_universe
FROM (SELECT *, count(DISTINCT asset_id) OVER (PARTITION BY universe_id) AS n_universe FROM stock_panel)
GROUP BY universe_id, period"""
    q["trailing_signal"] = f"WITH {STOCK_SIGNALS}\nSELECT universe_id, asset_id, period, period_idx, ret, signal FROM stock_signals"
    q["lag_returns"] = f"""WITH {STOCK_SIGNALS}
SELECT a.universe_id, a.asset_id, a.period, a.ret, b.ret AS prev_ret
FROM stock_signals a LEFT JOIN stock_signals b
  ON a.universe_id = b.universe_id AND a.asset_id = b.asset_id AND b.period_idx = a.period_idx - 1"""
    q["signal_ranks"] = f"""WITH {STOCK_SIGNALS},
defined AS (SELECT *, round(signal, 12) AS s FROM stock_signals WHERE signal IS NOT NULL)
SELECT universe_id, asset_id, period, signal,
       rank() OVER (PARTITION BY universe_id, period ORDER BY s) AS rank_min,
       row_number() OVER (PARTITION BY universe_id, period ORDER BY s, asset_id) AS rank_first,
       rank() OVER (PARTITION BY universe_id, period ORDER BY s) + (count(*) OVER (PARTITION BY universe_id, period, s) - 1) / 2.0 AS rank_average,
       count(*) OVER (PARTITION BY universe_id, period) AS n
FROM defined"""
    q["require_breadth"] = f"""WITH {STOCK_SIGNALS}
SELECT universe_id, period, count(signal) AS n_signals, count(signal) >= 30 AS eligible
FROM stock_signals GROUP BY universe_id, period"""
    q["top_bottom_k"] = f"WITH {STOCK_TOP_BOTTOM_15}\nSELECT universe_id, period, asset_id, signal, is_winner, is_loser FROM legs"
    q["long_short_returns"] = f"WITH {STOCK_SPREAD_SERIES}\nSELECT * FROM series"
    q["long_short_study"] = f"WITH {STOCK_SPREAD_SERIES}, {CLEAN_FACTORS}, {_spread_study('series', 'factors')}"
    q["wealth_study"] = f"WITH {STOCK_SPREAD_SERIES}, {CLEAN_FACTORS}, {_wealth('series', 'factors', True)}"
    q["wealth_drawdown"] = f"""WITH wealth AS (WITH {STOCK_SPREAD_SERIES}, {CLEAN_FACTORS}, {_wealth('series', 'factors', True)}),
{WEALTH_DRAWDOWN}"""
    q["rank_persistence"] = f"""WITH {STOCK_SIGNALS},
{_rank_persistence('stock_signals', 'asset_id')}"""
    q["sector_rank_persistence"] = f"""WITH {CLEAN_SECTOR_PANEL},
{_rank_persistence('sector_signals', 'asset')}"""
    q["strategy_sharpe"] = f"""WITH {STOCK_SPREAD_SERIES}, {CLEAN_FACTORS},
months AS (SELECT s.*, f.rf, f.mkt_rf FROM series s JOIN factors f ON s.universe_id = f.universe_id AND s.period = f.period),
rows_ AS (
  SELECT universe_id, 'winner_excess' AS strategy, winner - rf AS v FROM months
  UNION ALL SELECT universe_id, 'loser_excess', loser - rf FROM months
  UNION ALL SELECT universe_id, 'spread', spread FROM months
  UNION ALL SELECT universe_id, 'market_excess', mkt_rf FROM months
)
SELECT universe_id, strategy, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd,
       CASE WHEN stddev_samp(v) <> 0 THEN avg(v) / stddev_samp(v) END AS sharpe,
       CASE WHEN stddev_samp(v) <> 0 THEN avg(v) / stddev_samp(v) * sqrt(12) END AS sharpe_annual
FROM rows_ GROUP BY universe_id, strategy HAVING count(v) > 0"""
    q["rolling_three_month_sum"] = f"""WITH {STOCK_SPREAD_SERIES}
SELECT universe_id, period, spread,
       CASE WHEN row_number() OVER w >= 3 THEN sum(spread) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS sum3
FROM series WINDOW w AS (PARTITION BY universe_id ORDER BY period)"""
    q["yearly_sharpe"] = f"""WITH {STOCK_SPREAD_SERIES}
SELECT universe_id, year(period) AS year, count(spread) AS n, avg(spread) AS mean, stddev_samp(spread) AS sd,
       CASE WHEN stddev_samp(spread) <> 0 THEN avg(spread) / stddev_samp(spread) * sqrt(12) END AS sharpe_annual
FROM series GROUP BY universe_id, year(period)"""
    q["apply_return_corrections"] = f"""WITH {CLEAN_STOCK_PANEL},
fixes AS (
  SELECT universe_id, asset_id, period, op, {_strict('ret_text')} AS ret, revised_at FROM (
    SELECT universe_id, asset_id, {_period('mdate')} AS period, op, ret AS ret_text, revised_at,
           row_number() OVER (PARTITION BY universe_id, asset_id, {_period('mdate')} ORDER BY revised_at DESC, correction_id DESC) AS rn
    FROM return_corrections WHERE {_month_ok('mdate')}) WHERE rn = 1
)
SELECT p.* FROM stock_panel p
WHERE NOT EXISTS (SELECT 1 FROM fixes f WHERE f.universe_id = p.universe_id AND f.asset_id = p.asset_id AND f.period = p.period)
UNION ALL
SELECT universe_id, asset_id, period, ret, revised_at AS loaded_at FROM fixes WHERE op = 'upsert'"""
    q["listing_coverage_check"] = f"""WITH {CLEAN_STOCK_PANEL},
spans AS (
  SELECT asset_id, universe_id, date_trunc('month', listed)::DATE AS s0,
         date_trunc('month', coalesce(delisted, DATE '2012-12-01'))::DATE AS s1
  FROM securities
)
SELECT s.asset_id, s.universe_id,
       (year(s1) - year(s0)) * 12 + month(s1) - month(s0) + 1 AS expected,
       count(p.period) FILTER (WHERE p.period BETWEEN s0 AND s1) AS present,
       count(p.period) FILTER (WHERE p.period NOT BETWEEN s0 AND s1) AS outside,
       (year(s1) - year(s0)) * 12 + month(s1) - month(s0) + 1 - count(p.period) FILTER (WHERE p.period BETWEEN s0 AND s1) AS missing,
       count(p.period) FILTER (WHERE p.ret IS NULL) AS null_returns
FROM spans s LEFT JOIN stock_panel p ON p.asset_id = s.asset_id
GROUP BY s.asset_id, s.universe_id, s0, s1"""

    q["ingest_sector_wide"] = f"WITH {CLEAN_SECTOR_PANEL}\nSELECT * FROM sector_panel"
    q["sector_factors"] = f"WITH {CLEAN_SECTOR_PANEL}\nSELECT * FROM sector_factors"
    q["sector_leg_excess_returns"] = f"WITH {SECTOR_FIRST_RANK_LEGS}\nSELECT * FROM leg_excess"
    q["winner_study"] = _leg_study("winner")
    q["loser_study"] = _leg_study("loser")
    q["sector_long_short_returns"] = f"WITH {SECTOR_TOP_BOTTOM_SERIES}\nSELECT * FROM sseries"
    q["sector_long_short_study"] = f"WITH {SECTOR_TOP_BOTTOM_SERIES}, {_spread_study('sseries', 'sector_factors')}"
    q["unfunded_wealth_study"] = f"WITH {SECTOR_TOP_BOTTOM_SERIES}, {_wealth('sseries', 'sector_factors', False)}"
    q["sector_wealth_drawdown"] = f"""WITH wealth AS (WITH {SECTOR_TOP_BOTTOM_SERIES}, {_wealth('sseries', 'sector_factors', False)}),
{WEALTH_DRAWDOWN}"""
    q["complete_signal_months"] = f"""WITH {SECTOR_RANK_MATRIX}
SELECT s.universe_id, s.period, s.asset, s.asset_ord, s.ret, s.signal
FROM sector_signals s JOIN complete_months c ON s.universe_id = c.universe_id AND s.period = c.period"""
    q["sector_rank_matrix"] = f"WITH {SECTOR_RANK_MATRIX}\nSELECT universe_id, period, asset, signal, rank_min, is_long FROM flagged"
    q["monthly_turnover"] = f"""WITH {SECTOR_RANK_MATRIX}
SELECT universe_id, period,
       count(*) FILTER (WHERE prev IS NULL OR prev <> is_long) AS switches
FROM (SELECT *, lag(is_long) OVER (PARTITION BY universe_id, asset ORDER BY period) AS prev FROM flagged)
GROUP BY universe_id, period"""
    q["rank_stability_study"] = f"""WITH {SECTOR_RANK_MATRIX},
stats AS (
  SELECT universe_id, asset, asset_ord, count(*) AS n_months, avg(rank_min) AS avg_rank,
         stddev_samp(rank_min) AS rank_vol, avg(CASE WHEN is_long THEN 1.0 ELSE 0.0 END) AS long_freq
  FROM flagged GROUP BY universe_id, asset, asset_ord
)
SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY long_freq DESC, asset_ord) <= 15 AS in_best,
          row_number() OVER (PARTITION BY universe_id ORDER BY long_freq ASC, asset_ord) <= 15 AS in_worst
FROM stats"""
    q["crash_study"] = f"""WITH {SECTOR_AVERAGE_RANK_SPREAD}
SELECT r.universe_id, r.period, r.spread, r.mkt_rf, w.window_sum, w.window_end
FROM runs r JOIN worst w ON r.universe_id = w.universe_id AND r.pos BETWEEN w.end_pos - 2 AND w.end_pos"""
    q["year_report"] = f"""WITH {SECTOR_AVERAGE_RANK_SPREAD}
SELECT r.universe_id, r.period, r.spread, r.mkt_rf, r.rolling_sum,
       coalesce(r.pos BETWEEN w.end_pos - 2 AND w.end_pos, false) AS in_worst
FROM runs r LEFT JOIN worst w ON r.universe_id = w.universe_id"""
    return q
