-- Approximate prompt tokens per conversation and the model tier they need.
SELECT conv_id, sum(coalesce(length(text), 0) / 4.0) AS approx_tokens,
    CASE WHEN sum(coalesce(length(text), 0) / 4.0) > 3500 THEN 'large' ELSE 'standard' END AS tier
FROM conversations GROUP BY conv_id
