-- Silver cleaning of the three feeds (trim all Unicode whitespace, strict parsers).
w AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS ws),
silver_incidents AS (
  SELECT
    NULLIF(trim(CAST(incident_id AS VARCHAR), w.ws), '') AS incident_id,
    NULLIF(trim(CAST(company_name AS VARCHAR), w.ws), '') AS company_name,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(company_revenue_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(company_revenue_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS company_revenue_usd,
    upper(NULLIF(trim(CAST(country_hq AS VARCHAR), w.ws), '')) AS country_hq,
    NULLIF(trim(CAST(industry_primary AS VARCHAR), w.ws), '') AS industry_primary,
    NULLIF(trim(CAST(industry_secondary AS VARCHAR), w.ws), '') AS industry_secondary,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(employee_count AS VARCHAR), w.ws), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(CAST(employee_count AS VARCHAR), w.ws), '') AS BIGINT) END AS employee_count,
    CASE lower(NULLIF(trim(CAST(is_public_company AS VARCHAR), w.ws), '')) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_public_company,
    upper(NULLIF(trim(CAST(stock_ticker AS VARCHAR), w.ws), '')) AS stock_ticker,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim(CAST(incident_date AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(incident_date AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(incident_date AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(incident_date AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS DATE) AS incident_date,
    CASE lower(NULLIF(trim(CAST(incident_date_estimated AS VARCHAR), w.ws), '')) WHEN 'true' THEN true WHEN 'false' THEN false END AS incident_date_estimated,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim(CAST(discovery_date AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(discovery_date AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(discovery_date AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(discovery_date AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS DATE) AS discovery_date,
    CAST(CASE WHEN regexp_full_match(NULLIF(trim(CAST(disclosure_date AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(disclosure_date AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(disclosure_date AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(disclosure_date AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS DATE) AS disclosure_date,
    lower(NULLIF(trim(CAST(attack_vector_primary AS VARCHAR), w.ws), '')) AS attack_vector_primary,
    lower(NULLIF(trim(CAST(attack_vector_secondary AS VARCHAR), w.ws), '')) AS attack_vector_secondary,
    NULLIF(trim(regexp_replace(replace(replace(CAST(attack_chain AS VARCHAR), 'â†’', ' -> '), '→', ' -> '), '[' || w.ws || ']+', ' ', 'g'), w.ws), '') AS attack_chain,
    NULLIF(trim(CAST(attributed_group AS VARCHAR), w.ws), '') AS attributed_group,
    lower(NULLIF(trim(CAST(attribution_confidence AS VARCHAR), w.ws), '')) AS attribution_confidence,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(data_compromised_records AS VARCHAR), w.ws), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(CAST(data_compromised_records AS VARCHAR), w.ws), '') AS BIGINT) END AS data_compromised_records,
    lower(NULLIF(trim(CAST(data_type AS VARCHAR), w.ws), '')) AS data_type,
    NULLIF(trim(CAST(systems_affected AS VARCHAR), w.ws), '') AS systems_affected,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(downtime_hours AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(downtime_hours AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(downtime_hours AS VARCHAR), w.ws), '') AS DOUBLE) END AS downtime_hours,
    NULLIF(trim(CAST(data_source_primary AS VARCHAR), w.ws), '') AS data_source_primary,
    NULLIF(trim(CAST(data_source_secondary AS VARCHAR), w.ws), '') AS data_source_secondary,
    lower(NULLIF(trim(CAST(data_source_type AS VARCHAR), w.ws), '')) AS data_source_type,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(confidence_tier AS VARCHAR), w.ws), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(CAST(confidence_tier AS VARCHAR), w.ws), '') AS BIGINT) END AS confidence_tier,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(quality_score AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(quality_score AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(quality_score AS VARCHAR), w.ws), '') AS DOUBLE) END AS quality_score,
    array_to_string(list_transform(range(1, length(lower(NULLIF(trim(CAST(quality_grade AS VARCHAR), w.ws), ''))) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substr(lower(NULLIF(trim(CAST(quality_grade AS VARCHAR), w.ws), '')), i - 1, 1), '\p{L}') THEN upper(substr(lower(NULLIF(trim(CAST(quality_grade AS VARCHAR), w.ws), '')), i, 1)) ELSE substr(lower(NULLIF(trim(CAST(quality_grade AS VARCHAR), w.ws), '')), i, 1) END), '') AS quality_grade,
    NULLIF(trim(CAST(review_flag AS VARCHAR), w.ws), '') AS review_flag,
    NULLIF(trim(CAST(notes AS VARCHAR), w.ws), '') AS notes,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at,
    TIMESTAMP '2000-01-01' AS silver_loaded_at
  FROM incident_feed, w
),
_losses_typed AS (
  SELECT
    NULLIF(trim(CAST(incident_id AS VARCHAR), w.ws), '') AS incident_id,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(direct_loss_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(direct_loss_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS direct_loss_usd,
    lower(NULLIF(trim(CAST(direct_loss_method AS VARCHAR), w.ws), '')) AS direct_loss_method,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(ransom_demanded_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(ransom_demanded_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS ransom_demanded_usd,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(ransom_paid_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(ransom_paid_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS ransom_paid_usd,
    NULLIF(trim(CAST(ransom_source AS VARCHAR), w.ws), '') AS ransom_source,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(recovery_cost_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(recovery_cost_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS recovery_cost_usd,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(legal_fees_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(legal_fees_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS legal_fees_usd,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(regulatory_fine_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(regulatory_fine_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS regulatory_fine_usd,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(insurance_payout_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(insurance_payout_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS insurance_payout_usd,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(total_loss_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(total_loss_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS total_loss_usd,
    lower(NULLIF(trim(CAST(total_loss_method AS VARCHAR), w.ws), '')) AS total_loss_method,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(total_loss_lower_bound AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(total_loss_lower_bound AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS total_loss_lower_bound,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(total_loss_upper_bound AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(total_loss_upper_bound AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS total_loss_upper_bound,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(inflation_adjusted_usd AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(inflation_adjusted_usd AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS inflation_adjusted_usd,
    NULLIF(trim(CAST(cpi_index_used AS VARCHAR), w.ws), '') AS cpi_index_used,
    NULLIF(trim(CAST(notes AS VARCHAR), w.ws), '') AS notes,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at
  FROM loss_feed, w
),
silver_losses AS (
  SELECT *,
    COALESCE(total_loss_lower_bound <= total_loss_upper_bound, false) AS is_loss_range_valid,
    COALESCE(ransom_paid_usd > ransom_demanded_usd, false) AS is_ransom_paid_gt_demanded,
    TIMESTAMP '2000-01-01' AS silver_loaded_at
  FROM _losses_typed
),
_market_typed AS (
  SELECT
    NULLIF(trim(CAST(incident_id AS VARCHAR), w.ws), '') AS incident_id,
    upper(NULLIF(trim(CAST(stock_ticker AS VARCHAR), w.ws), '')) AS stock_ticker,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(price_7d_before AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(price_7d_before AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(price_7d_before AS VARCHAR), w.ws), '') AS DOUBLE) END AS price_7d_before,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(price_disclosure_day AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(price_disclosure_day AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(price_disclosure_day AS VARCHAR), w.ws), '') AS DOUBLE) END AS price_disclosure_day,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(price_1d_after AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(price_1d_after AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(price_1d_after AS VARCHAR), w.ws), '') AS DOUBLE) END AS price_1d_after,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(price_7d_after AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(price_7d_after AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(price_7d_after AS VARCHAR), w.ws), '') AS DOUBLE) END AS price_7d_after,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(price_30d_after AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(price_30d_after AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(price_30d_after AS VARCHAR), w.ws), '') AS DOUBLE) END AS price_30d_after,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(volume_avg_30d_baseline AS VARCHAR), w.ws), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(CAST(volume_avg_30d_baseline AS VARCHAR), w.ws), '') AS BIGINT) END AS volume_avg_30d_baseline,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(volume_disclosure_day AS VARCHAR), w.ws), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(CAST(volume_disclosure_day AS VARCHAR), w.ws), '') AS BIGINT) END AS volume_disclosure_day,
    NULLIF(trim(CAST(sector_index AS VARCHAR), w.ws), '') AS sector_index,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(sector_return_same_period AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(sector_return_same_period AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(sector_return_same_period AS VARCHAR), w.ws), '') AS DOUBLE) END AS sector_return_same_period,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(abnormal_return_1d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(abnormal_return_1d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(abnormal_return_1d AS VARCHAR), w.ws), '') AS DOUBLE) END AS abnormal_return_1d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(abnormal_return_7d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(abnormal_return_7d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(abnormal_return_7d AS VARCHAR), w.ws), '') AS DOUBLE) END AS abnormal_return_7d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(abnormal_return_30d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(abnormal_return_30d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(abnormal_return_30d AS VARCHAR), w.ws), '') AS DOUBLE) END AS abnormal_return_30d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(car_neg1_to_pos1 AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(car_neg1_to_pos1 AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(car_neg1_to_pos1 AS VARCHAR), w.ws), '') AS DOUBLE) END AS car_neg1_to_pos1,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(car_0_to_7 AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(car_0_to_7 AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(car_0_to_7 AS VARCHAR), w.ws), '') AS DOUBLE) END AS car_0_to_7,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(car_0_to_30 AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(car_0_to_30 AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(car_0_to_30 AS VARCHAR), w.ws), '') AS DOUBLE) END AS car_0_to_30,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(car_0_to_90 AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(car_0_to_90 AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(car_0_to_90 AS VARCHAR), w.ws), '') AS DOUBLE) END AS car_0_to_90,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(t_statistic_1d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(t_statistic_1d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(t_statistic_1d AS VARCHAR), w.ws), '') AS DOUBLE) END AS t_statistic_1d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(p_value_1d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(p_value_1d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(p_value_1d AS VARCHAR), w.ws), '') AS DOUBLE) END AS p_value_1d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(t_statistic_30d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(t_statistic_30d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(t_statistic_30d AS VARCHAR), w.ws), '') AS DOUBLE) END AS t_statistic_30d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(p_value_30d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(p_value_30d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(p_value_30d AS VARCHAR), w.ws), '') AS DOUBLE) END AS p_value_30d,
    CASE lower(NULLIF(trim(CAST(earnings_announcement_within_7d AS VARCHAR), w.ws), '')) WHEN 'true' THEN true WHEN 'false' THEN false END AS earnings_announcement_within_7d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(market_cap_at_disclosure AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(NULLIF(trim(CAST(market_cap_at_disclosure AS VARCHAR), w.ws), '') AS DECIMAL(38,9)) END AS market_cap_at_disclosure,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(volume_ratio_disclosure AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(volume_ratio_disclosure AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(volume_ratio_disclosure AS VARCHAR), w.ws), '') AS DOUBLE) END AS volume_ratio_disclosure,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(pre_incident_volatility_30d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(pre_incident_volatility_30d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(pre_incident_volatility_30d AS VARCHAR), w.ws), '') AS DOUBLE) END AS pre_incident_volatility_30d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(post_incident_volatility_30d AS VARCHAR), w.ws), ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(NULLIF(trim(CAST(post_incident_volatility_30d AS VARCHAR), w.ws), '')), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST(NULLIF(trim(CAST(post_incident_volatility_30d AS VARCHAR), w.ws), '') AS DOUBLE) END AS post_incident_volatility_30d,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(days_to_price_recovery AS VARCHAR), w.ws), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(trim(CAST(days_to_price_recovery AS VARCHAR), w.ws), '') AS BIGINT) END AS days_to_price_recovery,
    NULLIF(trim(CAST(notes AS VARCHAR), w.ws), '') AS notes,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(created_at AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    CASE WHEN regexp_full_match(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN TRY_CAST(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), '') || CASE WHEN regexp_matches(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), ''), '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN '' WHEN length(NULLIF(trim(CAST(updated_at AS VARCHAR), w.ws), '')) = 10 THEN ' 00:00:00Z' ELSE 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at
  FROM market_feed, w
),
silver_market AS (
  SELECT * EXCLUDE (pct_base),
    round((price_1d_after - price_disclosure_day) / pct_base, 6) AS pct_change_disclosure_to_1d,
    TIMESTAMP '2000-01-01' AS silver_loaded_at
  FROM (SELECT *, NULLIF(price_disclosure_day, 0) AS pct_base FROM _market_typed)
),
