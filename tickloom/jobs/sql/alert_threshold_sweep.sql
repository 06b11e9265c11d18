WITH judged AS (
    SELECT *
    FROM (SELECT tick_id AS id, max(spoof) = 1 AS is_spoof FROM spoof_labels GROUP BY 1)
    JOIN {{cancel_to_fill}} USING (id)
    JOIN {{size_moments}} USING (id, ts, symbol)
    WHERE is_spoof IS NOT NULL
), verdicts AS (
    SELECT rule, threshold, is_spoof,
           coalesce(if(rule = 'size_zscore', above >= threshold * threshold * below,
                       cancel_to_fill >= threshold), false) AS flagged
    FROM (SELECT rule, unnest([1, 2, 3, 5, 10]) AS threshold
          FROM (VALUES ('cancel_to_fill'), ('size_zscore')) r(rule))
    LEFT JOIN judged ON true
)
SELECT rule, threshold, count(*) FILTER (flagged AND is_spoof) AS true_pos,
       count(*) FILTER (flagged AND NOT is_spoof) AS false_pos,
       count(*) FILTER (NOT flagged AND is_spoof) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS "precision",
       true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM verdicts
GROUP BY rule, threshold
