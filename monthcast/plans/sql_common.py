"""Reference SQL shared by the query checks: common table expressions over the input tables.

Each query module states what it returns as one DuckDB SQL text built from
these fragments (run with the input tables registered as views under their own
names); the tests compare the Spark result with it.  Defaults match the jobs:
as-of is the last month ending before 2026-02-10, history 72 months, horizon 12.
"""

from __future__ import annotations

CTE = {
    "months": """
months AS (
  SELECT CAST(fiscal_year * 100 + fiscal_month AS INTEGER) AS period,
         CAST(fiscal_year AS INTEGER) AS fiscal_year, CAST(fiscal_month AS INTEGER) AS fiscal_month,
         CAST(dense_rank() OVER (ORDER BY min(calendar_date)) AS INTEGER) AS seq,
         CAST(max(days_in_month) AS INTEGER) AS days_in_month,
         min(calendar_date) AS month_start, max(calendar_date) AS month_end
  FROM fiscal_days GROUP BY fiscal_year, fiscal_month)""",
    "asof_m": """
asof_m AS (
  SELECT period, seq, month_start, month_end FROM months
  WHERE month_end < DATE '2026-02-10' ORDER BY seq DESC LIMIT 1)""",
    "facts": """
facts AS (
  SELECT fact_id,
         try_cast(trim(fiscal_year_label) AS INTEGER) * 100 + try_cast(trim(fiscal_month_label) AS INTEGER) AS period,
         unit_code AS unit, category, segment,
         coalesce(revenue, 0) AS revenue, coalesce(budget, 0) AS budget, revenue IS NULL AS revenue_missing,
         is_current_month, loaded_at
  FROM revenue_facts)""",
    "cube": """
cube AS (
  SELECT f.unit, coalesce(f.category, 'UNKNOWN') AS category, coalesce(f.segment, 'UNKNOWN') AS segment,
         f.period, m.seq, sum(f.revenue) AS net, sum(abs(f.revenue)) AS gross, sum(f.budget) AS budget
  FROM facts f JOIN months m ON f.period = m.period
  GROUP BY ALL)""",
    "unit_monthly": """
unit_monthly AS (
  SELECT unit, period, seq, sum(net) AS revenue FROM cube GROUP BY unit, period, seq)""",
    "cfg": """
cfg AS (
  SELECT
    coalesce(max(CASE WHEN setting_key = 'LOOKBACK_MONTHS' THEN value_number END), 12.0) AS lookback,
    coalesce(max(CASE WHEN setting_key = 'MIN_MONTHS_PRESENT' THEN value_number END),
             max(CASE WHEN setting_key = 'MIN_MONTHS_PRESENT_LAST12' THEN value_number END), 12.0) AS min_months_present,
    coalesce(max(CASE WHEN setting_key = 'MIN_NONZERO_MONTHS' THEN value_number END), 3.0) AS min_nonzero,
    coalesce(max(CASE WHEN setting_key = 'MIN_AVG_ABS_REV_PER_MONTH' THEN value_number END),
             max(CASE WHEN setting_key = 'MIN_AVG_ABS_REVENUE_LAST12' THEN value_number END),
             max(CASE WHEN setting_key = 'MIN_AVG_REV_PER_MONTH' THEN value_number END), 5000.0) AS min_avg_abs,
    coalesce(max(CASE WHEN setting_key = 'MIN_HISTORY_MONTHS_SINCE_FIRST_NONZERO' THEN value_number END), 12.0)
      AS min_history,
    coalesce(max(CASE WHEN setting_key = 'MIX_LOOKBACK_MONTHS' THEN value_number END),
             max(CASE WHEN setting_key = 'LOOKBACK_MONTHS' THEN value_number END), 12.0) AS mix_lookback,
    coalesce(max(CASE WHEN setting_key = 'MIX_MIN_NONZERO_MONTHS' THEN value_number END),
             max(CASE WHEN setting_key = 'MIN_NONZERO_MONTHS' THEN value_number END), 3.0) AS mix_min_nonzero
  FROM forecast_settings)""",
    "stats": """
stats AS (
  SELECT um.unit,
         count(*) FILTER (WHERE um.seq BETWEEN a.seq - c.lookback + 1 AND a.seq) AS months_present,
         count(*) FILTER (WHERE um.seq BETWEEN a.seq - c.lookback + 1 AND a.seq AND um.revenue <> 0) AS nonzero_months,
         CAST(min(um.seq) FILTER (WHERE um.seq <= a.seq AND um.revenue <> 0) AS INTEGER) AS first_nonzero_seq,
         CAST(sum(um.revenue) FILTER (WHERE um.seq BETWEEN a.seq - c.lookback + 1 AND a.seq) AS DECIMAL(18,2)) AS total,
         CAST(sum(abs(um.revenue)) FILTER (WHERE um.seq BETWEEN a.seq - c.lookback + 1 AND a.seq) AS DECIMAL(18,2))
           AS total_abs,
         any_value(c.lookback) AS lookback
  FROM unit_monthly um, asof_m a, cfg c
  GROUP BY um.unit
  HAVING count(*) FILTER (WHERE um.seq BETWEEN a.seq - c.lookback + 1 AND a.seq) > 0)""",
    "excl": """
excl AS (
  SELECT unit_code AS unit, effective_start, effective_end, updated_at, reason FROM (
    SELECT e.*, row_number() OVER (PARTITION BY unit_code ORDER BY updated_at DESC, effective_start DESC,
                                   reason ASC NULLS LAST) AS rn
    FROM unit_exclusions e, asof_m a
    WHERE e.effective_start <= a.month_end AND (e.effective_end IS NULL OR a.month_end <= e.effective_end))
  WHERE rn = 1)""",
    "elig": """
elig AS (
  SELECT s.unit, s.months_present, s.nonzero_months, s.first_nonzero_seq, s.total, s.total_abs,
         CAST(s.total AS DOUBLE) / s.lookback AS avg, CAST(s.total_abs AS DOUBLE) / s.lookback AS avg_abs,
         s.months_present >= c.min_months_present AS ok_present,
         coalesce(s.first_nonzero_seq <= a.seq - (c.min_history - 1), false) AS ok_history,
         s.nonzero_months >= c.min_nonzero AS ok_nonzero,
         CAST(s.total_abs AS DOUBLE) / s.lookback >= c.min_avg_abs AS ok_avg,
         x.unit IS NULL AS ok_manual,
         a.month_end AS asof_month_end
  FROM stats s CROSS JOIN cfg c CROSS JOIN asof_m a LEFT JOIN excl x ON x.unit = s.unit)""",
    "eligible": """
eligible AS (
  SELECT unit FROM elig WHERE ok_present AND ok_history AND ok_nonzero AND ok_avg AND ok_manual)""",
    "actuals": """
actuals AS (
  SELECT c.unit, c.category, c.period, c.seq, m.fiscal_year, m.fiscal_month, m.month_start, m.month_end,
         CAST(sum(c.net) AS DECIMAL(18,2)) AS revenue
  FROM cube c JOIN months m ON c.period = m.period, asof_m a
  WHERE c.seq BETWEEN greatest(1, a.seq - 72 + 1) AND a.seq
  GROUP BY ALL)""",
    "budget": """
budget AS (
  SELECT c.unit, c.category, c.period, c.seq, m.month_start, m.month_end,
         CAST(sum(c.budget) AS DECIMAL(18,2)) AS budget
  FROM cube c JOIN months m ON c.period = m.period, asof_m a
  WHERE c.seq BETWEEN greatest(1, a.seq - 72 + 1) AND a.seq + 12
  GROUP BY ALL)""",
    "preds": """
preds AS (
  SELECT DISTINCT p.*, r.run_id, r.family, r.candidate, r.status
  FROM (SELECT DISTINCT * FROM backtest_predictions) p JOIN model_runs r ON p.model_run_id = r.model_run_id)""",
    "errs": """
errs AS (
  SELECT p.*, p.y_true - p.y_pred AS resid, p.y_pred - p.y_true AS e, abs(p.y_pred - p.y_true) AS abs_e,
         abs(p.y_true) AS abs_y, b.base_abs_e
  FROM preds p LEFT JOIN (
    SELECT run_id, unit_code, category, anchor_seq, horizon, max(abs(y_pred - y_true)) AS base_abs_e
    FROM preds WHERE family = 'baseline' GROUP BY ALL) b
  ON b.run_id = p.run_id AND b.unit_code = p.unit_code AND b.category = p.category
     AND b.anchor_seq = p.anchor_seq AND b.horizon = p.horizon)""",
    "champion_run": """
champion_run AS (
  SELECT run_id FROM model_runs WHERE asof_period = (SELECT period FROM asof_m)
  GROUP BY run_id ORDER BY max(started_at) DESC, run_id DESC LIMIT 1)""",
    "micro": """
micro AS (
  SELECT model_run_id, CAST(horizon AS INTEGER) AS horizon,
         avg(CAST(abs_e AS DOUBLE)) AS mae, sqrt(avg(CAST(e AS DOUBLE) * CAST(e AS DOUBLE))) AS rmse,
         CAST(sum(abs_e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS wape,
         avg(CASE WHEN abs_y >= 100 THEN CAST(abs_e AS DOUBLE) / nullif(CAST(abs_y AS DOUBLE), 0) END) AS mape_eps,
         avg(CAST(abs_e AS DOUBLE)) / nullif(avg(CAST(base_abs_e AS DOUBLE)), 0) AS mase,
         CAST(sum(e) AS DOUBLE) / nullif(CAST(sum(abs_y) AS DOUBLE), 0) AS bias
  FROM errs GROUP BY GROUPING SETS ((model_run_id), (model_run_id, horizon)))""",
    "champion": """
champion AS (
  SELECT r.model_run_id FROM model_runs r JOIN champion_run c ON r.run_id = c.run_id
  LEFT JOIN micro m ON m.model_run_id = r.model_run_id AND m.horizon IS NULL
  WHERE r.status = 'SUCCEEDED'
  ORDER BY m.wape ASC NULLS LAST, r.model_run_id ASC LIMIT 1)""",
    "fc": """
fc AS (
  SELECT * FROM published_forecast WHERE forecast_run_id = (
    SELECT forecast_run_id FROM published_forecast GROUP BY forecast_run_id
    ORDER BY max(published_at) DESC, forecast_run_id DESC LIMIT 1))""",
}

# Order in which fragments may depend on each other.
ORDER = ["months", "asof_m", "facts", "cube", "unit_monthly", "cfg", "stats", "excl", "elig", "eligible",
         "actuals", "budget", "preds", "errs", "champion_run", "micro", "champion", "fc"]


def with_ctes(names: list[str], body: str, extra: str = "") -> str:
    """``WITH`` the named fragments (in dependency order) and any extra CTE text, then ``body``."""
    parts = [CTE[n].strip() for n in ORDER if n in names]
    if extra.strip():
        parts.append(extra.strip())
    return "WITH " + ",\n".join(parts) + "\n" + body.strip() + "\n"
