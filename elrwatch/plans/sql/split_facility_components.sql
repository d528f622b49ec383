SELECT MSH_1_9, string_split(MSH_1_3, '^')[1] AS facility_name, string_split(MSH_1_3, '^')[2] AS CLIA, string_split(MSH_1_3, '^')[3] AS identifier FROM lab_messages
