WITH budgets AS (
    SELECT budget_percent::INT AS budget_percent,
        (len(scores) - 1) * (100 - budget_percent) AS place,
        scores[place // 100 + 1] AS below, scores[(place + 99) // 100 + 1] AS above,
        below + (above - below) * (place % 100) / 100 AS cutoff
    FROM (
        SELECT list(risk_score ORDER BY risk_score) AS scores,
            unnest(range(1, 101)) AS budget_percent
        FROM decision_trail))
SELECT budget_percent, cutoff, count(*) AS reviewed, sum(actual_disputed)::BIGINT AS caught,
    caught / reviewed AS review_precision,
    coalesce(caught / nullif((SELECT sum(actual_disputed) FROM decision_trail), 0), 0)
        AS review_recall,
    review_precision / nullif((SELECT avg(actual_disputed) FROM decision_trail), 0) AS review_lift
FROM budgets JOIN decision_trail ON risk_score >= above
GROUP BY budget_percent, cutoff
