WITH RECURSIVE rooted AS (
    SELECT asset_id, asset_id AS root_id, parent_id IS NOT NULL AS detached, 0 AS depth, asset_name AS asset_path,
        [asset_id] AS way_down, size_bytes
    FROM assets
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT asset_id FROM assets)
    UNION ALL
    SELECT child.asset_id, root_id, detached, depth + 1, asset_path || '/' || child.asset_name,
        list_append(way_down, child.asset_id), child.size_bytes
    FROM rooted JOIN assets AS child ON child.parent_id = rooted.asset_id
), subtrees AS (
    SELECT above AS asset_id, count(*) - 1 AS descendants, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT unnest(way_down) AS above, size_bytes FROM rooted)
    GROUP BY above
)
SELECT asset_id, root_id, coalesce(detached, true) AS detached, depth, asset_path, descendants, total_bytes
FROM assets LEFT JOIN rooted USING (asset_id) LEFT JOIN subtrees USING (asset_id)
