-- The 25 vehicles per state that do most to make it miss its filed change by over 0.001, 2023-05-31.
WITH priced AS (
  SELECT st_abb, pol_sql_key, current_prem, proposed_prem,
         CASE WHEN trim(unit) = '' THEN 0 ELSE TRY_CAST(trim(unit) AS INTEGER) END AS unit
  FROM rater_premiums
  WHERE eval_date = DATE '2023-05-31' AND current_prem IS NOT NULL AND proposed_prem IS NOT NULL
), filed AS (
  SELECT st_abb, max({'d': effective_date, 'i': filing_id, 'c': filed_change}).c AS filed_change
  FROM rate_filings WHERE effective_date <= DATE '2023-05-31' GROUP BY st_abb
), missed AS (
  SELECT st_abb, filed_change,
         CAST(sum(proposed_prem) AS DOUBLE) / CAST(sum(current_prem) AS DOUBLE) - 1 - CAST(filed_change AS DOUBLE) AS difference
  FROM priced JOIN filed USING (st_abb) GROUP BY st_abb, filed_change HAVING sum(current_prem) <> 0
), gaps AS (
  SELECT st_abb, pol_sql_key, unit, difference,
         CAST(sum(proposed_prem) - sum(current_prem) * (1 + filed_change) AS DECIMAL(28,6)) AS gap
  FROM priced JOIN missed USING (st_abb)
  WHERE abs(difference) > 0.001
  GROUP BY st_abb, pol_sql_key, unit, difference, filed_change
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY st_abb ORDER BY abs(gap) DESC, pol_sql_key, unit) AS place
  FROM gaps WHERE sign(gap) = sign(difference)
)
SELECT row_number() OVER (ORDER BY st_abb, place) AS case_no,
       (SELECT max(v.vehicle_type) FROM policy_hist p JOIN vehicle_hist v
          ON p.pol_sql_key = v.pol_sql_key AND p.data_source_cc = 'GW' AND v.data_source_cc = 'GW'
         AND v.hist_beg_eff_ts <= DATE '2023-05-31' AND v.hist_end_eff_ts >= DATE '2023-05-31'
         AND p.hist_beg_eff_ts < v.hist_end_eff_ts AND p.hist_end_eff_ts >= v.hist_end_eff_ts
        WHERE v.pol_sql_key = c.pol_sql_key
          AND CASE WHEN trim(v.unit) = '' THEN 0 ELSE TRY_CAST(trim(v.unit) AS INTEGER) END = c.unit
          AND p.risk_state IN ('MD','PA','NJ','MN','AZ','CO','KS','CA','DE','MO','VA')
          AND policy_eff_date <= DATE '2023-05-31' AND policy_exp_date > DATE '2023-05-31'
          AND rtrim(und_code5) <> 'Cancelled' AND substring(p.policy_number, 4, 4) <> '9999') AS veh_type,
       CAST(substring(pol_sql_key, 1, 3) AS BIGINT) AS policy_symbol, CAST(unit AS BIGINT) AS unit,
       CAST(substring(pol_sql_key, 4, 9) AS BIGINT) AS policy_number, st_abb, gap
FROM chosen c WHERE place <= 25
