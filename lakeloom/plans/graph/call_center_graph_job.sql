SELECT 'node' AS kind, label AS name, count(id) AS submitted, count(DISTINCT id) AS stored
FROM call_center_sources LEFT JOIN call_center_records USING (label)
GROUP BY label
UNION ALL
SELECT 'edge', name, count(src_id), count(DISTINCT (src_id, dst_id)) FILTER (src_id IS NOT NULL)
FROM (SELECT unnest(['Agent:HANDLED', 'Call:HAS_CALL_TYPE', 'Recovery:HAS_CALL_TYPE']) AS name)
LEFT JOIN call_center_links ON name = src_label || ':' || rel_type
GROUP BY name
