FROM visits
QUALIFY pass_id IS NULL OR visit_id = min(visit_id) OVER (PARTITION BY pass_id, entered_at::DATE)
