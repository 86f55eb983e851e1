WITH RECURSIVE described AS (
    SELECT row_id, client_info, client_form FROM exports JOIN client_info_flatten USING (row_id)
), nodes AS (
    SELECT row_id, key AS key_path, value, type
    FROM described, json_each(if(client_form = 'json', client_info, '{}'))
    QUALIFY id = max(id) OVER (PARTITION BY row_id, key)
    UNION ALL
    SELECT row_id, key_path || '.' || child.key, child.value, child.type
    FROM nodes, json_each(if(nodes.type = 'OBJECT', nodes.value, '{}')) AS child
), paths AS (
    SELECT row_id, key_path, value ->> '$' AS value FROM nodes WHERE type != 'OBJECT'
    UNION ALL
    SELECT row_id, split_part(pair, '=', 1), last(pair[strpos(pair, '=') + 1:] ORDER BY place)
    FROM described, unnest(string_split(client_info[13:-2], ', ')) WITH ORDINALITY AS pairs (pair, place)
    WHERE client_form = 'legacy' AND contains(pair, '=')
    GROUP BY ALL
)
SELECT * FROM paths WHERE key_path != 'type'
