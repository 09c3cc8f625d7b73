-- The enriched survey's rows whose scores and regional means are all finite.
FROM {{enriched_survey}}
WHERE isfinite(COLUMNS('_norm$|_index$|_avg$|_years$'))
