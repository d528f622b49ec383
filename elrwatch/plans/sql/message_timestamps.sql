WITH stamped AS (
  SELECT *, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 14), '[0-9]{14}') THEN try_strptime(substr(MSH_1_6, 1, 14), '%Y%m%d%H%M%S') END AS message_time,
         CASE WHEN regexp_full_match(substr(list_filter(observations, lambda o: o.obx_num = 1)[1].observed_at, 1, 14), '[0-9]{14}') THEN try_strptime(substr(list_filter(observations, lambda o: o.obx_num = 1)[1].observed_at, 1, 14), '%Y%m%d%H%M%S') END AS test_time
  FROM lab_messages
)
SELECT MSH_1_9, message_time, message_time::DATE AS date, test_time, test_time::DATE AS test_date FROM stamped
