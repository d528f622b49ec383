WITH RECURSIVE rules AS (SELECT DISTINCT condition, test_pattern, result_pattern FROM condition_rules),
msgs AS (SELECT row_number() OVER () AS row_id, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date, observations FROM lab_messages),
hits AS (
  SELECT DISTINCT m.row_id, m.date, r.condition FROM (SELECT row_id, date, unnest(observations) AS o FROM msgs) m, rules r
  WHERE coalesce(regexp_matches(m.o.test, r.test_pattern) AND regexp_matches(m.o.result, r.result_pattern), false)
),
counts AS (SELECT condition, date, count(*) AS n FROM hits GROUP BY ALL),
daily AS (
  SELECT c.condition, d.date::DATE AS date, (floor((dayofyear(d.date::DATE) - 1) / 7) + 1)::INTEGER AS week,
         year(d.date::DATE)::INTEGER AS year, coalesce(n.n, 0)::BIGINT AS count
  FROM (SELECT DISTINCT condition FROM rules) c
  CROSS JOIN generate_series(DATE '2023-10-01', DATE '2024-06-30', INTERVAL 1 DAY) d(date)
  LEFT JOIN counts n ON n.condition = c.condition AND n.date = d.date::DATE
),
series AS (SELECT *, row_number() OVER (PARTITION BY condition ORDER BY date) AS rn FROM daily),
rec(condition, rn, e) AS (
  SELECT condition, 10, sum(count)::DOUBLE / 10 FROM series WHERE rn <= 10 GROUP BY condition HAVING count(*) = 10
  UNION ALL
  SELECT r.condition, r.rn + 1, s.count * (2.0::DOUBLE / 11) + r.e * (1 - 2.0::DOUBLE / 11)
  FROM rec r JOIN series s ON s.condition = r.condition AND s.rn = r.rn + 1
),
m1 AS (SELECT s.*, r.e AS ewma_pred, s.count - r.e AS difference FROM series s LEFT JOIN rec r ON r.condition = s.condition AND r.rn = s.rn),
m2 AS (SELECT *, stddev_samp(difference) OVER (PARTITION BY condition) AS standard_deviation FROM m1),
m3 AS (SELECT *, ewma_pred + 1.959964 * standard_deviation AS upper_bound FROM m2)
SELECT condition, date, week, year, count, ewma_pred, difference, standard_deviation, upper_bound,
       (CASE WHEN count > upper_bound THEN 2 WHEN count = 0 THEN 1 ELSE 0 END)::INTEGER AS alert,
       CASE WHEN lag(count) OVER w = 0 THEN NULL ELSE (count - lag(count) OVER w)::DOUBLE / lag(count) OVER w * 100 END AS percent_difference
FROM m3 WINDOW w AS (PARTITION BY condition ORDER BY date)
