-- Every feature of every case, as a number and as text.
SELECT case_id, field, risk_score, actual_disputed, decision,
    CASE field_text WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE field_text::DOUBLE END
        AS field_number,
    field_text
FROM (
    SELECT case_id, risk_score, actual_disputed, decision,
        COLUMNS(* EXCLUDE (case_id, risk_score, actual_disputed, decision))::VARCHAR
    FROM decision_trail)
UNPIVOT (field_text FOR field IN (
    COLUMNS(* EXCLUDE (case_id, risk_score, actual_disputed, decision))))
