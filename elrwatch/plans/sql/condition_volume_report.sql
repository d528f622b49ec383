WITH RECURSIVE pos AS (
  SELECT CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date, count(*) AS n FROM lab_messages WHERE coalesce(len(list_filter(observations, lambda o: coalesce(regexp_matches(o.test, '(?i)cov|sars coronavirus|sars-related coronavirus') AND regexp_matches(o.result, '(?i)^(detected|identified|sars-cov-2|covid 19 detected)|positive'), false))) > 0, false) GROUP BY ALL
),
daily AS (
  SELECT 'COVID positive' AS condition, d.date::DATE AS date,
         (floor((dayofyear(d.date::DATE) - 1) / 7) + 1)::INTEGER AS week, year(d.date::DATE)::INTEGER AS year,
         coalesce(p.n, 0)::BIGINT AS count
  FROM generate_series(DATE '2023-10-01', DATE '2024-06-30', INTERVAL 1 DAY) d(date) LEFT JOIN pos p ON p.date = d.date::DATE
),
series AS (SELECT *, row_number() OVER (ORDER BY date) AS rn FROM daily),
rec(rn, e) AS (
  SELECT 10, sum(count)::DOUBLE / 10 FROM series WHERE rn <= 10 HAVING count(*) = 10
  UNION ALL
  SELECT r.rn + 1, s.count * (2.0::DOUBLE / 11) + r.e * (1 - 2.0::DOUBLE / 11) FROM rec r JOIN series s ON s.rn = r.rn + 1
),
m1 AS (SELECT s.*, r.e AS ewma_pred, s.count - r.e AS difference FROM series s LEFT JOIN rec r ON r.rn = s.rn),
m2 AS (SELECT *, stddev_samp(difference) OVER () AS standard_deviation FROM m1),
m3 AS (SELECT *, ewma_pred + 1.959964 * standard_deviation AS upper_bound FROM m2)
SELECT condition, date, week, year, count, ewma_pred, difference, standard_deviation, upper_bound,
       (CASE WHEN count > upper_bound THEN 2 WHEN count = 0 THEN 1 ELSE 0 END)::INTEGER AS alert,
       CASE WHEN lag(count) OVER (ORDER BY date) = 0 THEN NULL
            ELSE (count - lag(count) OVER (ORDER BY date))::DOUBLE / lag(count) OVER (ORDER BY date) * 100 END AS percent_difference
FROM m3
