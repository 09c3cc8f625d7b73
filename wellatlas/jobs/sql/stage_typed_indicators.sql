SELECT codigo, country, year, sex, dim2, dim3, value_type, source, value,
       finite AS strict_number, leading_number,
       try_cast(bounds.low AS DOUBLE) AS interval_low,
       try_cast(bounds.high AS DOUBLE) AS interval_high, yes_no
FROM (SELECT *, regexp_extract(value, '^\d+(?:\.\d+)? \[(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)\]$',
                               ['low', 'high']) AS bounds
      FROM {{indicator_readings}})
