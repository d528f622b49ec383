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
),
wide AS (
  SELECT clean_facility_name, date, avg(lag_hours) AS message_lag_hours,
  count(*) FILTER (WHERE MSH_1_9 IS NULL)::DOUBLE / count(*) * 100 AS "Msg ID",
  count(*) FILTER (WHERE PID_1_22 IS NULL)::DOUBLE / count(*) * 100 AS "Ethnicity",
  count(*) FILTER (WHERE PID_1_10 IS NULL)::DOUBLE / count(*) * 100 AS "Race",
  count(*) FILTER (WHERE PID_1_5 IS NULL)::DOUBLE / count(*) * 100 AS "Patient Name",
  count(*) FILTER (WHERE PID_1_7 IS NULL)::DOUBLE / count(*) * 100 AS "DOB",
  count(*) FILTER (WHERE PID_1_8 IS NULL)::DOUBLE / count(*) * 100 AS "Sex",
  count(*) FILTER (WHERE PID_1_11 IS NULL)::DOUBLE / count(*) * 100 AS "Address",
  count(*) FILTER (WHERE PID_1_13 IS NULL)::DOUBLE / count(*) * 100 AS "Phone",
  count(*) FILTER (WHERE PV1_1_2 IS NULL)::DOUBLE / count(*) * 100 AS "Patient Class",
  count(*) FILTER (WHERE PV1_1_3 IS NULL)::DOUBLE / count(*) * 100 AS "Patient Location",
  count(*) FILTER (WHERE ORC_1_3 IS NULL)::DOUBLE / count(*) * 100 AS "ORC Accession ID",
  count(*) FILTER (WHERE OBR_1_3 IS NULL)::DOUBLE / count(*) * 100 AS "OBR Accession ID"
  FROM rows GROUP BY clean_facility_name, date
),
long AS (UNPIVOT wide ON "Msg ID", "Ethnicity", "Race", "Patient Name", "DOB", "Sex", "Address", "Phone", "Patient Class", "Patient Location", "ORC Accession ID", "OBR Accession ID" INTO NAME segment VALUE percent_blank)
SELECT clean_facility_name, date, message_lag_hours, segment, percent_blank,
       CASE WHEN percent_blank >= 0.2 THEN 'alert' ELSE 'expected' END AS blank_alert
FROM long
