WITH parents AS (SELECT DISTINCT label AS parent_label, id AS parent_id FROM call_center_records),
orphans AS (
    SELECT source_name AS child_table, child_column, parent_label, value AS delivered_key, count(*) AS child_rows
    FROM call_center_records
    JOIN csv_cells USING (line_id)
    JOIN (VALUES
        ('cc_calls', 'AgntSkllTrgtID', 'Agent'),
        ('cc_calls', 'CTID', 'CallType'),
        ('cc_routes', 'CallTypeID', 'CallType')
    ) AS link(source_name, child_column, parent_label) USING (source_name)
    WHERE column_name = lower(child_column)
        AND NOT EXISTS (SELECT 1 FROM parents WHERE parents.parent_label = link.parent_label AND parent_id = value)
    GROUP BY ALL
)
SELECT child_table, child_column, delivered_key, min(parent_id) AS suggested_key, child_rows
FROM orphans JOIN parents USING (parent_label)
WHERE regexp_full_match(delivered_key, ' *[0-9]+([.]0*)? *') AND regexp_full_match(parent_id, ' *[0-9]+([.]0*)? *')
    AND TRY_CAST(delivered_key AS HUGEINT) = TRY_CAST(parent_id AS HUGEINT)
GROUP BY ALL
