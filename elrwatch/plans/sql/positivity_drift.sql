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
results AS (
  SELECT clean_facility_name, trim(upper(string_split(o.test, '^')[1]), ' ') AS test_code, try_strptime(CASE WHEN regexp_full_match(substr(o.observed_at, 1, 14), '[0-9]{14}') THEN substr(o.observed_at, 1, 14) END, '%Y%m%d%H%M%S') AS time,
         EXISTS (SELECT 1 FROM condition_rules r WHERE regexp_matches(o.test, r.test_pattern) AND regexp_matches(o.result, r.result_pattern))::INTEGER AS positive
  FROM (SELECT clean_facility_name, unnest(observations) AS o FROM known) WHERE o.result <> ''
),
numbered AS (
  SELECT *, time::DATE AS date, positive - avg(positive) OVER (PARTITION BY test_code, time::DATE) AS excess,
         row_number() OVER (PARTITION BY clean_facility_name, test_code ORDER BY time, positive) AS rn
  FROM results WHERE test_code <> '' AND time IS NOT NULL
),
averaged(clean_facility_name, test_code, rn, e) AS (
  SELECT clean_facility_name, test_code, 100::BIGINT, avg(excess) FROM numbered WHERE rn <= 100 GROUP BY ALL HAVING count(*) = 100
  UNION ALL
  SELECT n.clean_facility_name, n.test_code, n.rn, n.excess * (2.0::DOUBLE / 101) + a.e * (1 - 2.0::DOUBLE / 101)
  FROM averaged a JOIN numbered n ON n.clean_facility_name = a.clean_facility_name AND n.test_code = a.test_code AND n.rn = a.rn + 1
)
SELECT clean_facility_name, test_code, date, count(*) AS results, sum(positive)::BIGINT AS positives,
       CASE WHEN abs(arg_max(e, rn)) <= 1e-9 THEN 0 ELSE arg_max(e, rn) END AS drift, CASE WHEN abs(max(e)) <= 1e-9 THEN 0 ELSE max(e) END AS highest
FROM numbered LEFT JOIN averaged USING (clean_facility_name, test_code, rn) GROUP BY clean_facility_name, test_code, date
