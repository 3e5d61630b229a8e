SELECT source_name, column_name,
    CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint' ELSE 'double' END AS data_type,
    count(*) AS value_count,
    count(*) FILTER (regexp_matches(value, '^-?0[0-9]')) AS zero_padded,
    if(bool_and(is_bigint), 0,
        count(*) FILTER (length(ltrim(replace(split_part(lower(value), 'e', 1), '.', ''), '-0')) > 15)) AS too_precise
FROM csv_cells
WHERE value IS NOT NULL
GROUP BY source_name, column_name
HAVING bool_and(regexp_full_match(value, '-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?')) AND zero_padded + too_precise > 0
