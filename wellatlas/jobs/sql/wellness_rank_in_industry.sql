SELECT respondent_id, industry, mental_wellness_index,
       count(*) OVER (PARTITION BY industry) AS industry_rows,
       rank() OVER peers AS industry_rank, cume_dist() OVER peers AS share_at_or_below
FROM {{scored_submissions}}
WHERE industry IS NOT NULL AND mental_wellness_index IS NOT NULL
WINDOW peers AS (PARTITION BY industry ORDER BY mental_wellness_index)
