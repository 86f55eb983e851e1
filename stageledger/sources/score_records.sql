-- The record id on each score line, found by the line's own header.
WITH split AS (
    SELECT file_id,
        list_transform(
            regexp_extract_all(COLUMNS('csv_') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        )
    FROM score_lines
)
SELECT file_id, csv_line[list_position(csv_header, 'recordid')] AS record_id FROM split
