SELECT count(*) AS evaluated, count(*) FILTER (decision = 'escalate') AS escalated,
    count(*) FILTER (decision = 'resolve') AS resolved,
    escalated / nullif(evaluated, 0) AS escalated_share
FROM decision_trail
