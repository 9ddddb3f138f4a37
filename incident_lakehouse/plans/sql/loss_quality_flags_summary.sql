-- uses: silver
SELECT COUNT(*) AS rows, COUNT(CASE WHEN is_loss_range_valid THEN 1 END) AS range_valid,
  COUNT(CASE WHEN total_loss_lower_bound IS NULL OR total_loss_upper_bound IS NULL THEN 1 END) AS range_missing,
  COUNT(CASE WHEN total_loss_lower_bound > total_loss_upper_bound THEN 1 END) AS range_inverted,
  COUNT(CASE WHEN is_ransom_paid_gt_demanded THEN 1 END) AS ransom_paid_gt_demanded,
  COUNT(CASE WHEN is_loss_range_valid AND (total_loss_usd < total_loss_lower_bound OR total_loss_usd > total_loss_upper_bound) THEN 1 END) AS total_outside_range
FROM silver_losses
