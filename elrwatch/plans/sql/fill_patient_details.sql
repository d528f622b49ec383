WITH converted AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, list_filter([{'obx_num': 1, 'test': OBX_1_3, 'result': OBX_1_5, 'observed_at': OBX_1_14}, {'obx_num': 2, 'test': OBX_2_3, 'result': OBX_2_5, 'observed_at': OBX_2_14}, {'obx_num': 3, 'test': OBX_3_3, 'result': OBX_3_5, 'observed_at': OBX_3_14}, {'obx_num': 4, 'test': OBX_4_3, 'result': OBX_4_5, 'observed_at': OBX_4_14}, {'obx_num': 5, 'test': OBX_5_3, 'result': OBX_5_5, 'observed_at': OBX_5_14}, {'obx_num': 6, 'test': OBX_6_3, 'result': OBX_6_5, 'observed_at': OBX_6_14}, {'obx_num': 7, 'test': OBX_7_3, 'result': OBX_7_5, 'observed_at': OBX_7_14}, {'obx_num': 8, 'test': OBX_8_3, 'result': OBX_8_5, 'observed_at': OBX_8_14}], lambda o: o.test IS NOT NULL) AS observations FROM legacy_messages),
texts AS (SELECT DISTINCT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, NULL::STRUCT(obx_num INTEGER, test VARCHAR, result VARCHAR, observed_at VARCHAR)[] AS observations FROM (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM lab_messages UNION ALL SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM converted)),
people AS (
  SELECT *, nullif(upper(trim(string_split(PID_1_5, '^')[1], ' ')), '') AS last_name, nullif(upper(trim(string_split(PID_1_5, '^')[2], ' ')), '') AS first_name,
         CASE WHEN regexp_full_match(substr(PID_1_7, 1, 8), '[0-9]{8}') THEN try_strptime(substr(PID_1_7, 1, 8), '%Y%m%d')::DATE END AS birth_date, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date
  FROM (SELECT false AS stored, * FROM texts UNION ALL SELECT true, MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM lab_messages)
),
counted AS (
  SELECT last_name, first_name, birth_date, detail, value, count(*) AS n FROM (SELECT last_name, first_name, birth_date, 'PID_1_22' AS detail, PID_1_22 AS value FROM people WHERE NOT stored AND PID_1_22 <> '' UNION ALL SELECT last_name, first_name, birth_date, 'PID_1_10' AS detail, PID_1_10 AS value FROM people WHERE NOT stored AND PID_1_10 <> '' UNION ALL SELECT last_name, first_name, birth_date, 'PID_1_8' AS detail, PID_1_8 AS value FROM people WHERE NOT stored AND PID_1_8 <> '' UNION ALL SELECT last_name, first_name, birth_date, 'PID_1_11' AS detail, PID_1_11 AS value FROM people WHERE NOT stored AND PID_1_11 <> '' UNION ALL SELECT last_name, first_name, birth_date, 'PID_1_13' AS detail, PID_1_13 AS value FROM people WHERE NOT stored AND PID_1_13 <> '')
  WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY last_name, first_name, birth_date, detail ORDER BY n DESC, value) = 1
),
known AS (SELECT last_name, first_name, birth_date, map(list(detail), list(value)) AS known FROM best GROUP BY ALL)
SELECT MSH_1_6, MSH_1_9, MSH_1_3, CASE WHEN coalesce(PID_1_22, '') = '' AND k.known['PID_1_22'] IS NOT NULL THEN k.known['PID_1_22'] ELSE PID_1_22 END AS PID_1_22, CASE WHEN coalesce(PID_1_10, '') = '' AND k.known['PID_1_10'] IS NOT NULL THEN k.known['PID_1_10'] ELSE PID_1_10 END AS PID_1_10, PID_1_5, PID_1_7, CASE WHEN coalesce(PID_1_8, '') = '' AND k.known['PID_1_8'] IS NOT NULL THEN k.known['PID_1_8'] ELSE PID_1_8 END AS PID_1_8, CASE WHEN coalesce(PID_1_11, '') = '' AND k.known['PID_1_11'] IS NOT NULL THEN k.known['PID_1_11'] ELSE PID_1_11 END AS PID_1_11, CASE WHEN coalesce(PID_1_13, '') = '' AND k.known['PID_1_13'] IS NOT NULL THEN k.known['PID_1_13'] ELSE PID_1_13 END AS PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations,
       list_filter([CASE WHEN coalesce(PID_1_22, '') = '' AND k.known['PID_1_22'] IS NOT NULL THEN 'PID_1_22' END, CASE WHEN coalesce(PID_1_10, '') = '' AND k.known['PID_1_10'] IS NOT NULL THEN 'PID_1_10' END, CASE WHEN coalesce(PID_1_8, '') = '' AND k.known['PID_1_8'] IS NOT NULL THEN 'PID_1_8' END, CASE WHEN coalesce(PID_1_11, '') = '' AND k.known['PID_1_11'] IS NOT NULL THEN 'PID_1_11' END, CASE WHEN coalesce(PID_1_13, '') = '' AND k.known['PID_1_13'] IS NOT NULL THEN 'PID_1_13' END], lambda name: name IS NOT NULL) AS filled
FROM (SELECT * FROM people WHERE stored) p LEFT JOIN known k USING (last_name, first_name, birth_date)
