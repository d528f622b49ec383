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
stamped AS (
  SELECT clean_facility_name,
         CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS day,
         CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 14), '[0-9]{14}') THEN try_strptime(substr(MSH_1_6, 1, 14), '%Y%m%d%H%M%S') END AS message_time,
         CASE WHEN regexp_full_match(substr(list_filter(observations, lambda o: o.obx_num = 1)[1].observed_at, 1, 14), '[0-9]{14}') THEN try_strptime(substr(list_filter(observations, lambda o: o.obx_num = 1)[1].observed_at, 1, 14), '%Y%m%d%H%M%S') END AS test_time
  FROM known
),
-- lag in hours where both full times exist; week = Monday of the message day
lagged AS (
  SELECT clean_facility_name, date_trunc('week', day)::DATE AS week_start,
         CASE WHEN message_time IS NOT NULL AND test_time IS NOT NULL
              THEN date_diff('second', test_time, message_time)::DOUBLE / 3600.0 END AS lag_hours
  FROM stamped WHERE day IS NOT NULL
),
grouped AS (
  SELECT clean_facility_name, week_start, count(*)::BIGINT AS messages, count(lag_hours)::BIGINT AS timed,
         list_sort(list(lag_hours) FILTER (WHERE lag_hours IS NOT NULL)) AS lags, max(lag_hours) AS max_lag_hours
  FROM lagged GROUP BY ALL
)
-- nearest rank: the smallest lag with at least the fraction p of the lags at or below it
SELECT clean_facility_name, week_start, messages, timed,
       CASE WHEN timed > 0 THEN lags[greatest(ceil(0.5 * timed)::BIGINT, 1)] END AS median_lag_hours,
       CASE WHEN timed > 0 THEN lags[greatest(ceil(0.9 * timed)::BIGINT, 1)] END AS p90_lag_hours,
       max_lag_hours
FROM grouped
