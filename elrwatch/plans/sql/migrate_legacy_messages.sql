WITH converted AS (SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, list_filter([{'obx_num': 1, 'test': OBX_1_3, 'result': OBX_1_5, 'observed_at': OBX_1_14}, {'obx_num': 2, 'test': OBX_2_3, 'result': OBX_2_5, 'observed_at': OBX_2_14}, {'obx_num': 3, 'test': OBX_3_3, 'result': OBX_3_5, 'observed_at': OBX_3_14}, {'obx_num': 4, 'test': OBX_4_3, 'result': OBX_4_5, 'observed_at': OBX_4_14}, {'obx_num': 5, 'test': OBX_5_3, 'result': OBX_5_5, 'observed_at': OBX_5_14}, {'obx_num': 6, 'test': OBX_6_3, 'result': OBX_6_5, 'observed_at': OBX_6_14}, {'obx_num': 7, 'test': OBX_7_3, 'result': OBX_7_5, 'observed_at': OBX_7_14}, {'obx_num': 8, 'test': OBX_8_3, 'result': OBX_8_5, 'observed_at': OBX_8_14}], lambda o: o.test IS NOT NULL) AS observations FROM legacy_messages)
SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM lab_messages UNION SELECT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM converted
