-- In-force vehicles and policies at every month end from 2022-01 to 2024-06, by state.
WITH months AS (
  SELECT CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS d
  FROM range(DATE '2022-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m)
), pairs AS (
  SELECT m.d AS eval_date, p.risk_state, p.pol_sql_key, v.unit
  FROM months m
  JOIN policy_hist p
    ON p.policy_eff_date <= m.d AND p.policy_exp_date > m.d
  JOIN vehicle_hist v
    ON v.pol_sql_key = p.pol_sql_key
   AND p.hist_beg_eff_ts < v.hist_end_eff_ts AND p.hist_end_eff_ts >= v.hist_end_eff_ts
   AND v.hist_beg_eff_ts <= CAST(m.d AS TIMESTAMP) AND v.hist_end_eff_ts >= CAST(m.d AS TIMESTAMP)
  WHERE p.data_source_cc = 'GW' AND v.data_source_cc = 'GW'
    AND p.risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
    AND rtrim(p.und_code5) <> 'Cancelled' AND substring(p.policy_number, 4, 4) <> '9999'
)
SELECT eval_date, risk_state,
       count(DISTINCT (pol_sql_key, CASE WHEN trim(unit) = '' THEN 0 ELSE TRY_CAST(trim(unit) AS INTEGER) END)) AS vehicles,
       count(DISTINCT pol_sql_key) AS policies
FROM pairs GROUP BY eval_date, risk_state
