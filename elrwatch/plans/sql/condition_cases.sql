WITH RECURSIVE converted AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, list_filter([{'obx_num': 1, 'test': OBX_1_3, 'result': OBX_1_5, 'observed_at': OBX_1_14}, {'obx_num': 2, 'test': OBX_2_3, 'result': OBX_2_5, 'observed_at': OBX_2_14}, {'obx_num': 3, 'test': OBX_3_3, 'result': OBX_3_5, 'observed_at': OBX_3_14}, {'obx_num': 4, 'test': OBX_4_3, 'result': OBX_4_5, 'observed_at': OBX_4_14}, {'obx_num': 5, 'test': OBX_5_3, 'result': OBX_5_5, 'observed_at': OBX_5_14}, {'obx_num': 6, 'test': OBX_6_3, 'result': OBX_6_5, 'observed_at': OBX_6_14}, {'obx_num': 7, 'test': OBX_7_3, 'result': OBX_7_5, 'observed_at': OBX_7_14}, {'obx_num': 8, 'test': OBX_8_3, 'result': OBX_8_5, 'observed_at': OBX_8_14}], lambda o: o.test IS NOT NULL) AS observations FROM legacy_messages),
sources AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM lab_messages UNION ALL SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM converted),
people AS (
  SELECT *, nullif(upper(trim(string_split(PID_1_5, '^')[1], ' ')), '') AS last_name, nullif(upper(trim(string_split(PID_1_5, '^')[2], ' ')), '') AS first_name,
         CASE WHEN regexp_full_match(substr(PID_1_7, 1, 8), '[0-9]{8}') THEN try_strptime(substr(PID_1_7, 1, 8), '%Y%m%d')::DATE END AS birth_date, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date
  FROM sources
),
rules AS (SELECT DISTINCT condition, test_pattern, result_pattern FROM condition_rules),
positives AS (
  SELECT DISTINCT r.condition, last_name, first_name, birth_date, date
  FROM (SELECT *, unnest(observations) AS o FROM people) m, rules r
  WHERE regexp_matches(m.o.test, r.test_pattern) AND regexp_matches(m.o.result, r.result_pattern)
    AND last_name IS NOT NULL AND first_name IS NOT NULL AND birth_date IS NOT NULL AND date IS NOT NULL
),
cases(condition, last_name, first_name, birth_date, first_date) AS (
  SELECT condition, last_name, first_name, birth_date, min(date) FROM positives GROUP BY ALL
  UNION ALL
  SELECT * FROM (
    SELECT p.condition, p.last_name, p.first_name, p.birth_date, min(p.date) AS first_date
    FROM cases c JOIN positives p USING (condition, last_name, first_name, birth_date)
    WHERE p.date > c.first_date + 90 GROUP BY ALL
  )
)
SELECT condition, last_name, first_name, birth_date, first_date, max(date) AS last_date, count(*) AS positive_days
FROM cases c JOIN positives p USING (condition, last_name, first_name, birth_date)
WHERE p.date BETWEEN first_date AND first_date + 90
GROUP BY condition, last_name, first_name, birth_date, first_date
