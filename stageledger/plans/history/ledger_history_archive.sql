WITH counted AS (
    SELECT * EXCLUDE (line_id), count(*) AS copies FROM typed_cells GROUP BY ALL
), contents AS (
    SELECT snapshot_version, copies, struct_pack(*COLUMNS(* EXCLUDE (snapshot_version, copies))) AS content,
        dense_rank() OVER (ORDER BY snapshot_version) AS step
    FROM counted
), runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY content, copies ORDER BY step) AS run FROM contents
), spans AS (
    SELECT min(snapshot_version) AS first_version, max(snapshot_version) AS last_version, copies, content
    FROM runs
    GROUP BY content, copies, run
)
SELECT first_version, last_version, copies, unnest(content) FROM spans
