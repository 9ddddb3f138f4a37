-- uses: silver
SELECT earnings_announcement_within_7d, COUNT(*) AS rows, AVG(abnormal_return_1d) AS avg_abnormal_return_1d,
  AVG(car_0_to_7) AS avg_car_0_to_7, AVG(car_0_to_30) AS avg_car_0_to_30
FROM silver_market GROUP BY earnings_announcement_within_7d
