WITH -- cleaned facility lookup: values trimmed of spaces, '' and 'NA' as NULL
lookup AS (
  SELECT
    CASE WHEN trim(facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(facility_name, ' ') END AS fn,
    CASE WHEN trim(CLIA, ' ') IN ('', 'NA') THEN NULL ELSE trim(CLIA, ' ') END AS clia,
    CASE WHEN trim(clean_facility_name, ' ') IN ('', 'NA') THEN NULL ELSE trim(clean_facility_name, ' ') END AS clean_facility_name
  FROM facility_list
),
stamped AS (
  SELECT *, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 14), '[0-9]{14}') THEN try_strptime(substr(MSH_1_6, 1, 14), '%Y%m%d%H%M%S') END AS message_time,
         CASE WHEN regexp_full_match(substr(list_filter(observations, lambda o: o.obx_num = 1)[1].observed_at, 1, 14), '[0-9]{14}') THEN try_strptime(substr(list_filter(observations, lambda o: o.obx_num = 1)[1].observed_at, 1, 14), '%Y%m%d%H%M%S') END AS test_time
  FROM lab_messages
),
rows AS (
  SELECT s.*, message_time::DATE AS date, test_time::DATE AS test_date,
         coalesce((message_time::DATE - test_time::DATE) * 24.0, 0.0)::DOUBLE AS lag_hours, l.clean_facility_name
  FROM (SELECT *, string_split(MSH_1_3, '^')[1] AS facility_name, string_split(MSH_1_3, '^')[2] AS CLIA FROM stamped) s
  LEFT JOIN lookup l ON s.facility_name IS NOT DISTINCT FROM l.fn AND s.CLIA IS NOT DISTINCT FROM l.clia
)
SELECT clean_facility_name, date,
  count(*) FILTER (WHERE MSH_1_9 IS NULL OR MSH_1_9 = '')::DOUBLE / count(*) * 100 AS msg_id,
  count(*) FILTER (WHERE PID_1_22 IS NULL OR PID_1_22 = '')::DOUBLE / count(*) * 100 AS ethnicity,
  count(*) FILTER (WHERE PID_1_10 IS NULL OR PID_1_10 = '')::DOUBLE / count(*) * 100 AS race,
  count(*) FILTER (WHERE PID_1_5 IS NULL OR PID_1_5 = '')::DOUBLE / count(*) * 100 AS patient_name,
  count(*) FILTER (WHERE PID_1_7 IS NULL OR PID_1_7 = '')::DOUBLE / count(*) * 100 AS dob,
  count(*) FILTER (WHERE PID_1_8 IS NULL OR PID_1_8 = '')::DOUBLE / count(*) * 100 AS sex,
  count(*) FILTER (WHERE PID_1_11 IS NULL OR PID_1_11 = '')::DOUBLE / count(*) * 100 AS address,
  count(*) FILTER (WHERE PID_1_13 IS NULL OR PID_1_13 = '')::DOUBLE / count(*) * 100 AS phone,
  count(*) FILTER (WHERE PV1_1_2 IS NULL OR PV1_1_2 = '')::DOUBLE / count(*) * 100 AS patient_class,
  count(*) FILTER (WHERE PV1_1_3 IS NULL OR PV1_1_3 = '')::DOUBLE / count(*) * 100 AS patient_location,
  count(*) FILTER (WHERE ORC_1_3 IS NULL OR ORC_1_3 = '')::DOUBLE / count(*) * 100 AS orc_accession_id,
  count(*) FILTER (WHERE OBR_1_3 IS NULL OR OBR_1_3 = '')::DOUBLE / count(*) * 100 AS obr_accession_id
FROM rows GROUP BY clean_facility_name, date
