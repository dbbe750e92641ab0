-- Step-wise average precision of the negated second external score.
WITH s AS (SELECT -ext_source_2 AS score, target AS label FROM application_train
           WHERE target IS NOT NULL AND ext_source_2 IS NOT NULL AND NOT isnan(ext_source_2)),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY score),
r AS (SELECT pos,
             sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp FROM c),
t AS (SELECT coalesce(sum(pos), 0)::BIGINT AS n_pos, sum(pos * tp / (tp + fp)) AS s FROM r)
SELECT n_pos, CASE WHEN n_pos > 0 THEN s / n_pos END AS average_precision FROM t
