SELECT * FROM $case_fields
WHERE case_id = (SELECT case_id FROM decision_trail ORDER BY risk_score DESC, case_id LIMIT 1)
