WITH converted AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, list_filter([{'obx_num': 1, 'test': OBX_1_3, 'result': OBX_1_5, 'observed_at': OBX_1_14}, {'obx_num': 2, 'test': OBX_2_3, 'result': OBX_2_5, 'observed_at': OBX_2_14}, {'obx_num': 3, 'test': OBX_3_3, 'result': OBX_3_5, 'observed_at': OBX_3_14}, {'obx_num': 4, 'test': OBX_4_3, 'result': OBX_4_5, 'observed_at': OBX_4_14}, {'obx_num': 5, 'test': OBX_5_3, 'result': OBX_5_5, 'observed_at': OBX_5_14}, {'obx_num': 6, 'test': OBX_6_3, 'result': OBX_6_5, 'observed_at': OBX_6_14}, {'obx_num': 7, 'test': OBX_7_3, 'result': OBX_7_5, 'observed_at': OBX_7_14}, {'obx_num': 8, 'test': OBX_8_3, 'result': OBX_8_5, 'observed_at': OBX_8_14}], lambda o: o.test IS NOT NULL) AS observations FROM legacy_messages),
c AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations, count(*) AS legacy_rows FROM converted GROUP BY ALL),
s AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations, count(*) AS stored_rows FROM lab_messages GROUP BY ALL)
SELECT c.MSH_1_9, c.MSH_1_3, c.MSH_1_6, c.legacy_rows, s.stored_rows FROM c JOIN s ON c.MSH_1_6 IS NOT DISTINCT FROM s.MSH_1_6 AND c.MSH_1_9 IS NOT DISTINCT FROM s.MSH_1_9 AND c.MSH_1_3 IS NOT DISTINCT FROM s.MSH_1_3 AND c.PID_1_22 IS NOT DISTINCT FROM s.PID_1_22 AND c.PID_1_10 IS NOT DISTINCT FROM s.PID_1_10 AND c.PID_1_5 IS NOT DISTINCT FROM s.PID_1_5 AND c.PID_1_7 IS NOT DISTINCT FROM s.PID_1_7 AND c.PID_1_8 IS NOT DISTINCT FROM s.PID_1_8 AND c.PID_1_11 IS NOT DISTINCT FROM s.PID_1_11 AND c.PID_1_13 IS NOT DISTINCT FROM s.PID_1_13 AND c.PID_1_18 IS NOT DISTINCT FROM s.PID_1_18 AND c.PV1_1_2 IS NOT DISTINCT FROM s.PV1_1_2 AND c.PV1_1_3 IS NOT DISTINCT FROM s.PV1_1_3 AND c.NTE_1_3 IS NOT DISTINCT FROM s.NTE_1_3 AND c.OBR_1_3 IS NOT DISTINCT FROM s.OBR_1_3 AND c.ORC_1_3 IS NOT DISTINCT FROM s.ORC_1_3 AND c.observations IS NOT DISTINCT FROM s.observations
