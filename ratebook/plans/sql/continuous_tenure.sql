-- Unbroken spans of cover per policy, counted day by day.
WITH terms AS (
  SELECT *, min(CASE WHEN rtrim(und_code5) = 'Cancelled' THEN CAST(hist_beg_eff_ts AS DATE) END)
              OVER (PARTITION BY pol_sql_key) AS cancelled
  FROM policy_hist
  WHERE data_source_cc = 'GW' AND policy_eff_date IS NOT NULL AND policy_exp_date IS NOT NULL
    AND substring(pol_sql_key, 4, 4) <> '9999'
), days AS (
  SELECT DISTINCT substring(pol_sql_key, 1, 10) AS policy, pol_sql_key,
         CAST(unnest(range(policy_eff_date, least(policy_exp_date, cancelled), INTERVAL 1 DAY)) AS DATE) AS day
  FROM terms
), runs AS (
  SELECT *, day - CAST(dense_rank() OVER (PARTITION BY policy ORDER BY day) AS INTEGER) AS run FROM days
)
SELECT policy, min(day) AS span_start, max(day) + 1 AS span_end, count(DISTINCT pol_sql_key) AS terms
FROM runs GROUP BY policy, run
