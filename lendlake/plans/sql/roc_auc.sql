-- Exact ROC AUC of the negated second external score.
WITH s AS (SELECT -ext_source_2 AS score, target AS label FROM application_train
           WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL AND NOT isnan(ext_source_2)),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c),
t AS (SELECT coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
             sum(pos * (neg_below + 0.5 * neg)) AS wins FROM r)
SELECT n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos::DOUBLE * n_neg) END AS roc_auc FROM t
