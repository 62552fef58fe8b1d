-- The second rater's premium change for the in-force book against the filed change, 2023-05-31.
WITH vehicles AS (
  SELECT DISTINCT p.risk_state AS st_abb, p.pol_sql_key,
         CASE WHEN trim(v.unit) = '' THEN 0 ELSE TRY_CAST(trim(v.unit) AS INTEGER) END AS unit
  FROM policy_hist p JOIN vehicle_hist v
    ON p.pol_sql_key = v.pol_sql_key AND p.data_source_cc = 'GW' AND v.data_source_cc = 'GW'
   AND v.hist_beg_eff_ts <= DATE '2023-05-31' AND v.hist_end_eff_ts >= DATE '2023-05-31'
   AND p.hist_beg_eff_ts < v.hist_end_eff_ts AND p.hist_end_eff_ts >= v.hist_end_eff_ts
  WHERE p.risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
    AND policy_eff_date <= DATE '2023-05-31' AND policy_exp_date > DATE '2023-05-31'
    AND rtrim(und_code5) <> 'Cancelled' AND substring(p.policy_number, 4, 4) <> '9999'
), premiums AS (
  SELECT r.*, v.st_abb IS NOT NULL AS in_book, v.unit AS own_unit,
         v.st_abb IS NOT NULL AND current_prem IS NOT NULL AND proposed_prem IS NOT NULL AS complete
  FROM rater_premiums r LEFT JOIN vehicles v
    ON v.st_abb = r.st_abb AND v.pol_sql_key = r.pol_sql_key
   AND v.unit = CASE WHEN trim(r.unit) = '' THEN 0 ELSE TRY_CAST(trim(r.unit) AS INTEGER) END
  WHERE eval_date = DATE '2023-05-31' AND r.st_abb IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
), counted AS (
  SELECT st_abb, count(*) AS vehicles FROM vehicles GROUP BY st_abb
), summed AS (
  SELECT st_abb, count(DISTINCT (pol_sql_key, own_unit)) FILTER (complete) AS rated_vehicles,
         sum(current_prem) FILTER (complete) AS cur, sum(proposed_prem) FILTER (complete) AS prop,
         count(*) FILTER (NOT in_book) AS outside_rows
  FROM premiums GROUP BY st_abb
), filed AS (
  SELECT st_abb, max({'d': effective_date, 'i': filing_id, 'c': filed_change}).c AS filed_change
  FROM rate_filings WHERE effective_date <= DATE '2023-05-31' GROUP BY st_abb
), changes AS (
  SELECT st_abb, coalesce(vehicles, 0) AS vehicles, coalesce(rated_vehicles, 0) AS rated_vehicles,
         CAST(coalesce(cur, 0) AS DECIMAL(22,2)) AS current_total, CAST(coalesce(prop, 0) AS DECIMAL(22,2)) AS proposed_total,
         CASE WHEN cur <> 0 THEN CAST(prop AS DOUBLE) / CAST(cur AS DOUBLE) - 1 END AS indicated_change,
         coalesce(outside_rows, 0) AS outside_rows
  FROM counted FULL JOIN summed USING (st_abb)
)
SELECT st_abb, vehicles, rated_vehicles, current_total, proposed_total, indicated_change, filed_change,
       indicated_change - CAST(filed_change AS DOUBLE) AS difference, outside_rows
FROM changes LEFT JOIN filed USING (st_abb)
