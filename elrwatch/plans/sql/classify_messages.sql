SELECT MSH_1_9, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date, CASE WHEN coalesce(len(list_filter(observations, lambda o: coalesce(regexp_matches(o.test, '(?i)cov|sars coronavirus|sars-related coronavirus') AND regexp_matches(o.result, '(?i)^(detected|identified|sars-cov-2|covid 19 detected)|positive'), false))) > 0, false) THEN 'COVID positive' ELSE 'other' END AS condition FROM lab_messages
