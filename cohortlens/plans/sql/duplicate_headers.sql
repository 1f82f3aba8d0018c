-- Header texts seen more than once per sheet.
SELECT sheet_name, header_text AS column_name, CAST(count(*) AS BIGINT) AS duplicate_count
FROM sheet_headers WHERE header_text IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1 ORDER BY 1, 2
