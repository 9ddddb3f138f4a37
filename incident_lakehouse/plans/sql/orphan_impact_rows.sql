-- uses: silver
SELECT 'financial_impact' AS feed, incident_id, COUNT(*) AS rows FROM silver_losses
WHERE incident_id IS NOT NULL AND incident_id NOT IN (SELECT incident_id FROM silver_incidents WHERE incident_id IS NOT NULL) GROUP BY incident_id
UNION ALL
SELECT 'market_impact' AS feed, incident_id, COUNT(*) AS rows FROM silver_market
WHERE incident_id IS NOT NULL AND incident_id NOT IN (SELECT incident_id FROM silver_incidents WHERE incident_id IS NOT NULL) GROUP BY incident_id
