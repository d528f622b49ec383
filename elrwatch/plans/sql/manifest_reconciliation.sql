SELECT coalesce(m.path, f.path) AS path,
  CASE WHEN f.path IS NULL THEN 'missing' WHEN m.path IS NULL THEN 'unlisted' WHEN f.length < m.byte_count THEN 'truncated'
       WHEN f.length > m.byte_count THEN 'oversize' ELSE 'ok' END AS status, m.byte_count, f.length
FROM file_manifest m FULL JOIN message_files f ON f.path = m.path
