WITH -- cleaned facility lookup: values trimmed of spaces, '' and 'NA' as NULL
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
messages AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT *, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date FROM known)
  WHERE date BETWEEN DATE '2023-10-01' AND DATE '2024-06-30'
),
days AS (
  SELECT clean_facility_name, date, lead(date) OVER (PARTITION BY clean_facility_name ORDER BY date) AS next
  FROM (SELECT DISTINCT clean_facility_name, date FROM messages)
),
outages AS (SELECT clean_facility_name, date + 1 AS first_day, next - 1 AS last_day, next - date - 1 AS days FROM days WHERE next - date > 1),
observed AS (
  SELECT id, clean_facility_name, date, CASE WHEN regexp_full_match(substr(o.observed_at, 1, 8), '[0-9]{8}') THEN try_strptime(substr(o.observed_at, 1, 8), '%Y%m%d')::DATE END AS observed,
         EXISTS (SELECT 1 FROM condition_rules r WHERE regexp_matches(o.test, r.test_pattern) AND regexp_matches(o.result, r.result_pattern)) AS positive
  FROM (SELECT id, clean_facility_name, date, unnest(observations) AS o FROM messages)
),
held AS (
  SELECT clean_facility_name, first_day, count(DISTINCT id) AS delayed, count(DISTINCT CASE WHEN positive THEN id END) AS delayed_positive, max(date - observed) AS longest_delay
  FROM outages JOIN observed USING (clean_facility_name) WHERE observed BETWEEN first_day AND last_day AND date > last_day GROUP BY ALL
)
SELECT clean_facility_name, first_day, last_day, days::INTEGER AS days, coalesce(delayed, 0) AS delayed, coalesce(delayed_positive, 0) AS delayed_positive, longest_delay::INTEGER AS longest_delay
FROM outages LEFT JOIN held USING (clean_facility_name, first_day)
