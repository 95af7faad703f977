-- The numbered lines of the raw log files.
WITH decoded AS (
    SELECT file_path, modified_at, try(decode(content)) AS as_utf8,
           CASE WHEN as_utf8 IS NULL THEN 'latin-1' ELSE 'utf-8' END AS encoding,
           coalesce(as_utf8,
                    array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(content), '..')], '')) AS text
    FROM log_files
    WHERE content IS NOT NULL
), pieces AS (
    SELECT file_path, modified_at, encoding, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM decoded
), numbered AS (
    SELECT file_path, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line, encoding, modified_at,
           len(parts) AS part_count
    FROM pieces
)
SELECT * EXCLUDE (part_count) FROM numbered WHERE pos < part_count OR line <> ''
