SELECT DISTINCT MSH_1_6, MSH_1_9, MSH_1_3, PID_1_22, PID_1_10, PID_1_5, PID_1_7, PID_1_8, PID_1_11, PID_1_13, PID_1_18, PV1_1_2, PV1_1_3, NTE_1_3, OBR_1_3, ORC_1_3, observations FROM lab_messages
