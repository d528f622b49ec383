SELECT MSH_1_9, o.obx_num, o.test, o.result, coalesce(regexp_matches(o.test, '(?i)cov|sars coronavirus|sars-related coronavirus') AND regexp_matches(o.result, '(?i)^(detected|identified|sars-cov-2|covid 19 detected)|positive'), false) AS matched
FROM (SELECT MSH_1_9, unnest(observations) AS o FROM lab_messages)
