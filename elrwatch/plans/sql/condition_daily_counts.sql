WITH pos AS (
  SELECT CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date, count(*) AS n FROM lab_messages WHERE coalesce(len(list_filter(observations, lambda o: coalesce(regexp_matches(o.test, '(?i)cov|sars coronavirus|sars-related coronavirus') AND regexp_matches(o.result, '(?i)^(detected|identified|sars-cov-2|covid 19 detected)|positive'), false))) > 0, false) GROUP BY ALL
),
daily AS (
  SELECT 'COVID positive' AS condition, d.date::DATE AS date,
         (floor((dayofyear(d.date::DATE) - 1) / 7) + 1)::INTEGER AS week, year(d.date::DATE)::INTEGER AS year,
         coalesce(p.n, 0)::BIGINT AS count
  FROM generate_series(DATE '2023-10-01', DATE '2024-06-30', INTERVAL 1 DAY) d(date) LEFT JOIN pos p ON p.date = d.date::DATE
)
SELECT * FROM daily
