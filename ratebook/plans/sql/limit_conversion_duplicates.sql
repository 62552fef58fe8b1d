-- Limit lookup keys listed more than once, with the distinct rater values.
SELECT st_abb, gw_cov_peril, gw_hdb_value, count(*) AS rows,
       string_agg(DISTINCT gw_rater_value, '|' ORDER BY gw_rater_value COLLATE "C") AS rater_values
FROM limit_conversion
GROUP BY st_abb, gw_cov_peril, gw_hdb_value
HAVING count(*) > 1
