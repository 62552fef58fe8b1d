-- Policies per state in bands of 5 % of the change that the proposed premiums bring, 2023-05-31.
WITH terms AS (
  SELECT st_abb, pol_sql_key, CAST(100 * sum(current_prem) AS HUGEINT) AS c, CAST(100 * sum(proposed_prem) AS HUGEINT) AS p
  FROM rater_premiums
  WHERE eval_date = DATE '2023-05-31' AND current_prem IS NOT NULL AND proposed_prem IS NOT NULL
  GROUP BY st_abb, pol_sql_key HAVING sum(current_prem) > 0
), banded AS (
  -- The remainder is made positive first, as division cuts towards zero.
  SELECT *, 5 * ((20 * (p - c) - ((20 * (p - c)) % c + c) % c) // c) AS band_pct, CAST(p AS DOUBLE) / CAST(c AS DOUBLE) - 1 AS change
  FROM terms
)
SELECT st_abb, CAST(band_pct AS INTEGER) AS band_pct, count(*) AS policies,
       CAST(sum(c) / 100 AS DECIMAL(22,2)) AS current_total, CAST(sum(p) / 100 AS DECIMAL(22,2)) AS proposed_total,
       min(change) AS min_change, max(change) AS max_change
FROM banded GROUP BY st_abb, band_pct
