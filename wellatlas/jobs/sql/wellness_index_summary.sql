SELECT n, round_even(round(100 * COLUMNS(* EXCLUDE n), 6), 0) / 100
FROM (SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
             quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
             quantile_cont(x, 0.75) AS p75, max(x) AS max_value
      FROM (SELECT mental_wellness_index AS x FROM {{scored_submissions}}))
