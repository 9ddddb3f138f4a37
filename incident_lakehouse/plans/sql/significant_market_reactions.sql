-- uses: silver
SELECT sector_index, COUNT(*) AS rows, COUNT(CASE WHEN p_value_1d < 0.05 THEN 1 END) AS significant,
  CAST(COUNT(CASE WHEN p_value_1d < 0.05 THEN 1 END) AS DOUBLE) / COUNT(*) AS significant_share,
  AVG(CASE WHEN p_value_1d < 0.05 THEN abnormal_return_1d END) AS avg_significant_return
FROM silver_market WHERE p_value_1d IS NOT NULL GROUP BY sector_index
