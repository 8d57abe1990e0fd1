SELECT tbl,
    CASE WHEN b.line IS NULL THEN 'only_legacy' WHEN a.line IS NULL THEN 'only_corrected' ELSE 'changed' END
        AS difference,
    a.line AS legacy_line, b.line AS corrected_line
FROM lines_of_legacy_build a FULL JOIN lines_of_corrected_build b USING (tbl, row_key)
WHERE a.line IS DISTINCT FROM b.line
