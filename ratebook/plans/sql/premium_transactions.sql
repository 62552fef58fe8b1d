-- Every change of a term's premium; the premium is worked out anew at every instant of its history.
WITH cov AS (
  SELECT DISTINCT pol_sql_key, coverage_cd, cov_premium_amt, hist_beg_eff_ts AS beg,
         CASE WHEN trim(unit) = '' THEN 0 ELSE TRY_CAST(trim(unit) AS INTEGER) END AS unit,
         CASE WHEN CAST(hist_end_eff_ts AS DATE) <> DATE '9999-12-31' THEN hist_end_eff_ts END AS fin
  FROM coverage_hist WHERE data_source_cc = 'GW' AND substring(pol_sql_key, 4, 4) <> '9999'
), gone AS (
  SELECT DISTINCT pol_sql_key, hist_beg_eff_ts AS beg,
         CASE WHEN CAST(hist_end_eff_ts AS DATE) <> DATE '9999-12-31' THEN hist_end_eff_ts END AS fin
  FROM policy_hist WHERE rtrim(und_code5) = 'Cancelled' AND substring(pol_sql_key, 4, 4) <> '9999'
), instants AS (
  SELECT pol_sql_key, beg AS ts FROM cov UNION SELECT pol_sql_key, fin FROM cov WHERE fin IS NOT NULL
  UNION SELECT pol_sql_key, beg FROM gone UNION SELECT pol_sql_key, fin FROM gone WHERE fin IS NOT NULL
), cells AS (
  SELECT i.pol_sql_key, i.ts, max(c.cov_premium_amt) AS premium
  FROM instants i JOIN cov c ON c.pol_sql_key = i.pol_sql_key AND c.beg <= i.ts AND (c.fin IS NULL OR c.fin > i.ts)
  GROUP BY i.pol_sql_key, i.ts, c.unit, c.coverage_cd
), totals AS (
  SELECT pol_sql_key, ts, sum(premium) AS premium FROM cells GROUP BY pol_sql_key, ts
), off AS (
  SELECT DISTINCT i.pol_sql_key, i.ts
  FROM instants i JOIN gone g ON g.pol_sql_key = i.pol_sql_key AND g.beg <= i.ts AND (g.fin IS NULL OR g.fin > i.ts)
), levels AS (
  SELECT i.pol_sql_key, i.ts, CASE WHEN o.ts IS NULL THEN coalesce(t.premium, 0) ELSE 0 END AS premium_after
  FROM instants i LEFT JOIN totals t ON t.pol_sql_key = i.pol_sql_key AND t.ts = i.ts
  LEFT JOIN off o ON o.pol_sql_key = i.pol_sql_key AND o.ts = i.ts
), steps AS (
  SELECT *, lag(premium_after, 1, 0) OVER (PARTITION BY pol_sql_key ORDER BY ts) AS premium_before FROM levels
)
SELECT pol_sql_key, ts AS change_ts, CAST(premium_before AS DECIMAL(22,2)) AS premium_before,
       CAST(premium_after AS DECIMAL(22,2)) AS premium_after,
       (SELECT min(job_nbr) FROM policy_jobs j
        WHERE rtrim(j.policy_number) = substring(s.pol_sql_key, 1, 10) AND j.tran_proc_ts = s.ts) AS job_nbr
FROM steps s WHERE premium_before <> premium_after
