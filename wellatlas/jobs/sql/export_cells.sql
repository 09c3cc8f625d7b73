-- Every field of the export's readable records, with its readings as a number and a timestamp.
SELECT record_no, column_name,
       CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"')
            ELSE coalesce(raw, '') END AS text,
       CASE WHEN regexp_full_match(
                text, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*')
            THEN try_cast(trim(text) AS DOUBLE) END AS number,
       CASE WHEN number = floor(number) THEN try_cast(trim(text) AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN timezone('UTC', try_strptime(text, '%Y-%m-%d %H:%M:%S')) END AS instant
FROM (SELECT record_no,
             unnest(regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS raw,
             unnest(['respondent_id', 'submitted_at', 'received_at', 'age', 'work_location',
                     'weekly_hours', 'completion_seconds', 'industry', 'region',
                     'mental_health_condition', 'physical_activity', 'work_life_balance_rating',
                     'social_isolation_rating', 'company_support_for_remote_work', 'remarks'])
                 AS column_name
      FROM survey_export
      WHERE csv_text <> ''
        AND split_part(csv_text, ',', 1) NOT IN ('respondent_id', '"respondent_id"')
        AND regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){1,15}'))
