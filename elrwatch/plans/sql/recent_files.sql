SELECT path, modified_at FROM message_files WHERE modified_at >= TIMESTAMPTZ '2024-06-19 00:00:00+00' AND NOT contains(path, 'Manual Uploads')
