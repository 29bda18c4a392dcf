-- Ranking quality per `series` of an enclosing query's `cases`, from each case's own rank.
SELECT series, count(*) AS cases, sum(hit)::BIGINT AS positives,
    (sum(hit * middle_rank) - positives * (positives + 1) / 2)
        / nullif(positives * (count(*) - positives), 0) AS roc_auc,
    avg(share_from_here) FILTER (hit = 1) AS average_precision
FROM (
    SELECT series, actual_disputed AS hit,
        rank() OVER (PARTITION BY series ORDER BY risk_score)
            + (count(*) OVER (PARTITION BY series, risk_score) - 1) / 2 AS middle_rank,
        avg(actual_disputed) OVER (PARTITION BY series ORDER BY risk_score DESC) AS share_from_here
    FROM cases)
GROUP BY series
