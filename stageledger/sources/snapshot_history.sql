SELECT * FROM typed_cells WHERE snapshot_version >= 7 AND assessment_id IS DISTINCT FROM 'fnamea'
