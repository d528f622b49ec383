WITH rules AS (SELECT DISTINCT condition, test_pattern, result_pattern FROM condition_rules),
msgs AS (SELECT row_number() OVER () AS row_id, MSH_1_9, CASE WHEN regexp_full_match(substr(MSH_1_6, 1, 8), '[0-9]{8}') THEN try_strptime(substr(MSH_1_6, 1, 8), '%Y%m%d')::DATE END AS date, observations FROM lab_messages),
hits AS (
  SELECT DISTINCT m.row_id, r.condition FROM (SELECT row_id, unnest(observations) AS o FROM msgs) m, rules r
  WHERE coalesce(regexp_matches(m.o.test, r.test_pattern) AND regexp_matches(m.o.result, r.result_pattern), false)
)
SELECT m.MSH_1_9, m.date, coalesce(h.condition, 'other') AS condition FROM msgs m LEFT JOIN hits h ON h.row_id = m.row_id
