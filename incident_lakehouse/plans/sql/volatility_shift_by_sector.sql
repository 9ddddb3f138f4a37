-- uses: silver
SELECT sector_index, COUNT(*) AS rows, AVG(pre_incident_volatility_30d) AS avg_pre,
  AVG(post_incident_volatility_30d) AS avg_post, AVG(post_incident_volatility_30d - pre_incident_volatility_30d) AS avg_shift,
  AVG(CASE WHEN post_incident_volatility_30d > pre_incident_volatility_30d THEN 1.0 ELSE 0.0 END) AS rising_share
FROM silver_market WHERE pre_incident_volatility_30d IS NOT NULL AND post_incident_volatility_30d IS NOT NULL
  AND NOT isnan(pre_incident_volatility_30d) AND NOT isnan(post_incident_volatility_30d) GROUP BY sector_index
