WITH RECURSIVE -- cleaned facility lookup: values trimmed of spaces, '' and 'NA' as NULL
lookup AS (
  SELECT
    CASE WHEN trim(facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(facility_name, ' ') END AS fn,
    CASE WHEN trim(CLIA, ' ') IN ('', 'NA') THEN NULL ELSE trim(CLIA, ' ') END AS clia,
    CASE WHEN trim(clean_facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(clean_facility_name, ' ') END AS clean_facility_name
  FROM facility_list
),
-- distinct (message, clean name) of listed senders with a clean name, with message day
known AS (
  SELECT DISTINCT m.*, l.clean_facility_name
  FROM (SELECT *, string_split(MSH_1_3, '^')[1] AS facility_name, string_split(MSH_1_3, '^')[2] AS CLIA FROM lab_messages) m
  JOIN lookup l ON m.facility_name IS NOT DISTINCT FROM l.fn AND m.CLIA IS NOT DISTINCT FROM l.clia
  WHERE l.clean_facility_name IS NOT NULL
),
-- Monday of each message's Monday-to-Sunday week; distinct messages per facility and week
counts AS (
  SELECT clean_facility_name, date_trunc('week', date)::DATE AS week_start, count(*) AS count
  FROM (
    SELECT clean_facility_name,
           CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date
    FROM known
  ) GROUP BY ALL
),
-- the whole weeks of 2023-10-01..2024-06-30: Mondays 2023-10-02 to 2024-06-24
filled AS (
  SELECT f.clean_facility_name, d.week_start::DATE AS week_start, coalesce(c.count, 0)::BIGINT AS count
  FROM (SELECT DISTINCT clean_facility_name FROM counts) f
  CROSS JOIN generate_series(DATE '2023-10-02', DATE '2024-06-24', INTERVAL 7 DAY) d(week_start)
  LEFT JOIN counts c ON c.clean_facility_name = f.clean_facility_name AND c.week_start = d.week_start::DATE
),
series AS (
  SELECT *, row_number() OVER (PARTITION BY clean_facility_name ORDER BY week_start) AS rn FROM filled
),
rec(clean_facility_name, rn, e) AS (
  SELECT clean_facility_name, 10, sum(count)::DOUBLE / 10 FROM series WHERE rn <= 10 GROUP BY clean_facility_name HAVING count(*) = 10
  UNION ALL
  SELECT r.clean_facility_name, r.rn + 1, s.count * (2.0::DOUBLE / 11) + r.e * (1 - 2.0::DOUBLE / 11)
  FROM rec r JOIN series s ON s.clean_facility_name = r.clean_facility_name AND s.rn = r.rn + 1
),
ewma AS (
  SELECT s.clean_facility_name, s.week_start, s.count, r.e AS ewma_pred
  FROM series s LEFT JOIN rec r ON r.clean_facility_name = s.clean_facility_name AND r.rn = s.rn
),
r1 AS (SELECT *, round(ewma_pred * 1000) / 1000 AS p FROM ewma),
r2a AS (SELECT *, round((count - p) * 1000) / 1000 AS difference FROM r1),
r2 AS (SELECT *, CASE WHEN p = 0 THEN NULL ELSE round(difference / p * 100 * 1000) / 1000 END AS percent_difference FROM r2a),
r3 AS (SELECT *, round(stddev_samp(difference) OVER (PARTITION BY clean_facility_name) * 1000) / 1000 AS standard_deviation FROM r2),
r4 AS (SELECT *, round((p + 1.959964 * standard_deviation) * 1000) / 1000 AS upper_bound FROM r3),
report AS (
  SELECT clean_facility_name, week_start, count, p + 0.0 AS ewma_pred, difference + 0.0 AS difference,
         percent_difference + 0.0 AS percent_difference, standard_deviation, upper_bound + 0.0 AS upper_bound,
         (CASE WHEN count > upper_bound THEN 2 WHEN count = 0 THEN 1 ELSE 0 END)::INTEGER AS alert
  FROM r4
)
SELECT * FROM report
