-- Invalid records with the first reason they fail.
SELECT topic, "partition", "offset", arrival, value, reason FROM parsed WHERE reason IS NOT NULL
