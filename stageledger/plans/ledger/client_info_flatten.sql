WITH formed AS (
    SELECT row_id, client_info,
        CASE WHEN client_info IS NULL THEN 'missing'
            WHEN regexp_matches(client_info, '^\s*\{') AND json_valid(client_info) THEN 'json'
            WHEN starts_with(client_info, 'ClientInfo [') AND ends_with(client_info, ']') THEN 'legacy'
            ELSE 'unreadable' END AS client_form
    FROM exports
), entries AS (
    SELECT row_id, id AS place, key, value ->> '$' AS text
    FROM formed, json_each(if(client_form = 'json', client_info, '{}'))
    UNION ALL
    SELECT row_id, place, split_part(pair, '=', 1), pair[strpos(pair, '=') + 1:]
    FROM formed, unnest(string_split(client_info[13:-2], ', ')) WITH ORDINALITY AS pairs (pair, place)
    WHERE client_form = 'legacy' AND contains(pair, '=')
)
SELECT row_id, client_form,
    last(text ORDER BY place) FILTER (key = 'appName') AS app_name,
    last(text ORDER BY place) FILTER (key = 'appVersion') AS app_version,
    last(text ORDER BY place) FILTER (key = 'deviceName') AS device_name,
    last(text ORDER BY place) FILTER (key = 'osName') AS os_name,
    last(text ORDER BY place) FILTER (key = 'osVersion') AS os_version,
    last(text ORDER BY place) FILTER (key = 'sdkVersion') AS sdk_version
FROM formed LEFT JOIN entries USING (row_id)
GROUP BY row_id, client_form
