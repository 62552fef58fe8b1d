-- Version-history defects in the four history tables, overlaps found by comparing every pair.
WITH h AS (
  SELECT 'policy_hist' AS table_name, pol_sql_key, '' AS entity, hist_beg_eff_ts, hist_end_eff_ts,
         CASE WHEN hist_end_eff_ts IS NULL THEN 'null_end' END AS i1,
         CASE WHEN hist_end_eff_ts < hist_beg_eff_ts THEN 'end_before_beg' END AS i2,
         count(*) OVER (PARTITION BY policy_hist) AS copies
  FROM policy_hist
  UNION ALL
  SELECT 'vehicle_hist' AS table_name, pol_sql_key, unit AS entity, hist_beg_eff_ts, hist_end_eff_ts,
         CASE WHEN hist_end_eff_ts IS NULL THEN 'null_end' END AS i1,
         CASE WHEN hist_end_eff_ts < hist_beg_eff_ts THEN 'end_before_beg' END AS i2,
         count(*) OVER (PARTITION BY vehicle_hist) AS copies
  FROM vehicle_hist
  UNION ALL
  SELECT 'driver_hist' AS table_name, pol_sql_key, CAST(driver_id AS VARCHAR) AS entity, hist_beg_eff_ts, hist_end_eff_ts,
         CASE WHEN hist_end_eff_ts IS NULL THEN 'null_end' END AS i1,
         CASE WHEN hist_end_eff_ts < hist_beg_eff_ts THEN 'end_before_beg' END AS i2,
         count(*) OVER (PARTITION BY driver_hist) AS copies
  FROM driver_hist
  UNION ALL
  SELECT 'coverage_hist' AS table_name, pol_sql_key, unit || ':' || coverage_cd AS entity, hist_beg_eff_ts, hist_end_eff_ts,
         CASE WHEN hist_end_eff_ts IS NULL THEN 'null_end' END AS i1,
         CASE WHEN hist_end_eff_ts < hist_beg_eff_ts THEN 'end_before_beg' END AS i2,
         count(*) OVER (PARTITION BY coverage_hist) AS copies
  FROM coverage_hist
), iv AS (
  SELECT DISTINCT table_name, pol_sql_key, entity, hist_beg_eff_ts AS b, hist_end_eff_ts AS e FROM h
  WHERE hist_beg_eff_ts IS NOT NULL AND hist_end_eff_ts IS NOT NULL
), overlapping AS (
  SELECT DISTINCT a.table_name, a.pol_sql_key, a.entity, a.b, a.e
  FROM iv a JOIN iv b
    ON a.table_name = b.table_name AND a.pol_sql_key = b.pol_sql_key AND a.entity = b.entity
   AND (a.b <> b.b OR a.e <> b.e) AND a.b < b.e AND b.b < a.e
)
SELECT DISTINCT * FROM (
  SELECT table_name, pol_sql_key, entity, hist_beg_eff_ts, hist_end_eff_ts, i1 AS issue FROM h WHERE i1 IS NOT NULL
  UNION ALL
  SELECT table_name, pol_sql_key, entity, hist_beg_eff_ts, hist_end_eff_ts, i2 FROM h WHERE i2 IS NOT NULL
  UNION ALL
  SELECT table_name, pol_sql_key, entity, hist_beg_eff_ts, hist_end_eff_ts, 'repeated' FROM h WHERE copies > 1
  UNION ALL
  SELECT table_name, pol_sql_key, entity, b, e, 'overlap' FROM overlapping
)
