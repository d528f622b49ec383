WITH rows AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations, count(*) AS copies, row_number() OVER () AS row_id FROM lab_messages GROUP BY MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations),
elements AS (SELECT row_id, copies, unnest(observations) AS o FROM rows)
SELECT o.test AS test, o.result AS result, sum(copies)::BIGINT AS observations, count(DISTINCT row_id) AS messages,
       coalesce(regexp_matches(o.test, '(?i)cov|sars coronavirus|sars-related coronavirus') AND regexp_matches(o.result, '(?i)^(detected|identified|sars-cov-2|covid 19 detected)|positive'), false) AS matched
FROM elements GROUP BY o.test, o.result
