SELECT * FROM snapshot_load
WHERE was_completed = 1 AND started_on > TIMESTAMP '2023-03-01'
    AND started_on < (SELECT date_trunc('second', max(started_on)) FROM snapshot_load)
