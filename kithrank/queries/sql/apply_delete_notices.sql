SELECT tbl,
    CASE WHEN b.line IS NULL THEN 'deleted' WHEN a.line <> b.line THEN 'updated' ELSE 'kept' END AS outcome,
    coalesce(b.line, a.line) AS line
FROM lines_of_whole_build a LEFT JOIN lines_after_deletions b USING (tbl, row_key)
