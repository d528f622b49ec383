SELECT MSH_1_9, MSH_1_6, MSH_1_3, o.obx_num, o.test, o.result, o.observed_at FROM (SELECT MSH_1_9, MSH_1_6, MSH_1_3, unnest(observations) AS o FROM lab_messages) WHERE o.test IS NOT NULL
