-- Per state, the second rater's indicated premium change against the filed change, 2023-05-31.
WITH priced AS (
  SELECT * FROM rater_premiums
  WHERE eval_date = DATE '2023-05-31' AND current_prem IS NOT NULL AND proposed_prem IS NOT NULL
), totals AS (
  SELECT st_abb, CAST(sum(current_prem) AS DECIMAL(22,2)) AS current_total,
         CAST(sum(proposed_prem) AS DECIMAL(22,2)) AS proposed_total, CASE WHEN sum(current_prem) <> 0 THEN CAST(sum(proposed_prem) AS DOUBLE) / CAST(sum(current_prem) AS DOUBLE) - 1 END AS indicated_change
  FROM priced GROUP BY st_abb
), filed AS (
  SELECT st_abb, max({'d': effective_date, 'c': filed_change}).c AS filed_change
  FROM rate_filings WHERE effective_date <= DATE '2023-05-31' GROUP BY st_abb
)
SELECT t.st_abb, current_total, proposed_total, indicated_change, f.filed_change,
       indicated_change - CAST(f.filed_change AS DOUBLE) AS difference
FROM totals t LEFT JOIN filed f ON f.st_abb = t.st_abb
