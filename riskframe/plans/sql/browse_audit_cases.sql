SELECT case_id, field, position, f.* EXCLUDE (case_id, field)
FROM $case_fields f JOIN (SELECT case_id, position FROM $preview_audit_trail) USING (case_id)
