-- Precision and recall at every distinct score of the negated second external score.
WITH s AS (SELECT -ext_source_2 AS score, target AS label FROM application_train
           WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL AND NOT isnan(ext_source_2)),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
r AS (SELECT score,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             sum(pos) OVER () AS n_pos FROM c)
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall
FROM r
