SELECT decision, count(*) AS cases, sum(actual_disputed)::BIGINT AS disputed,
    min(risk_score) AS min_score, avg(risk_score) AS mean_score, max(risk_score) AS max_score,
    disputed / cases AS dispute_rate, cases / sum(cases) OVER () AS case_share,
    coalesce(disputed / nullif(sum(disputed) OVER (), 0), 0) AS dispute_share
FROM decision_trail
GROUP BY decision
