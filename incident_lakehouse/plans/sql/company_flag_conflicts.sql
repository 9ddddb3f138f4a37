-- uses: silver
SELECT company_name, COUNT(*) AS rows, COUNT(CASE WHEN is_public_company THEN 1 END) AS true_rows,
  COUNT(CASE WHEN NOT is_public_company THEN 1 END) AS false_rows, COUNT(CASE WHEN is_public_company IS NULL THEN 1 END) AS null_rows
FROM silver_incidents WHERE company_name IS NOT NULL GROUP BY company_name
HAVING (COUNT(CASE WHEN is_public_company THEN 1 END) > 0)::INT + (COUNT(CASE WHEN NOT is_public_company THEN 1 END) > 0)::INT
  + (COUNT(CASE WHEN is_public_company IS NULL THEN 1 END) > 0)::INT > 1
