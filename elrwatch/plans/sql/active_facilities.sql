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
counts AS (
  SELECT clean_facility_name,
         CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date,
         count(*) AS count
  FROM known GROUP BY ALL
),
filled AS (
  SELECT f.clean_facility_name, d.date::DATE AS date, coalesce(c.count, 0)::BIGINT AS count
  FROM (SELECT DISTINCT clean_facility_name FROM counts) f
  CROSS JOIN generate_series(DATE '2023-10-01', DATE '2024-06-30', INTERVAL 1 DAY) d(date)
  LEFT JOIN counts c ON c.clean_facility_name = f.clean_facility_name AND c.date = d.date::DATE
),
series AS (
  SELECT *, row_number() OVER (PARTITION BY clean_facility_name ORDER BY date) AS rn FROM filled
),
rec(clean_facility_name, rn, e) AS (
  SELECT clean_facility_name, 10, sum(count)::DOUBLE / 10 FROM series WHERE rn <= 10 GROUP BY clean_facility_name HAVING count(*) = 10
  UNION ALL
  SELECT r.clean_facility_name, r.rn + 1, s.count * (2.0::DOUBLE / 11) + r.e * (1 - 2.0::DOUBLE / 11)
  FROM rec r JOIN series s ON s.clean_facility_name = r.clean_facility_name AND s.rn = r.rn + 1
),
ewma AS (
  SELECT s.clean_facility_name, s.date, s.count, r.e AS ewma_pred
  FROM series s LEFT JOIN rec r ON r.clean_facility_name = s.clean_facility_name AND r.rn = s.rn
)
SELECT DISTINCT clean_facility_name FROM counts
