SELECT (row_number() OVER (ORDER BY case_id) - 1)::INT AS position, *
FROM decision_trail
QUALIFY position < 200
