"""DuckDB reference queries for the jobs that process neighbourhood text files."""

_WITH_TEXTS = r"""
WITH texts AS (
    SELECT *, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') AS file_text
    FROM source_files WHERE folder IN ('barrios_json', 'barrios_csv'))"""

WHOLE_TEXTS = f"""{_WITH_TEXTS}
SELECT file_id, file_name, octet_length(file_bytes) AS n_bytes, file_text IS NOT NULL AS is_utf8, file_text,
       length(file_text) AS n_chars, len(lines) - CAST(lines[-1] = '' AS INTEGER) AS n_lines
FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM texts)"""

_WITH_VALID_LINES = rf"""{_WITH_TEXTS},
lines AS (
    SELECT file_id, modified_at, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line
    FROM texts WHERE folder = 'barrios_csv'),
records AS (
    SELECT CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[1], '[+-]?[0-9]+')
                THEN TRY_CAST(parts[1] AS BIGINT) END AS id_barrio,
           nullif(parts[2], '') AS tipo_objeto, nullif(array_to_string(parts[3:], ','), '') AS nombre_barrio,
           file_id, modified_at
    FROM (SELECT *, string_split(line, ',') AS parts FROM lines WHERE line != '')),
sound AS (
    SELECT * FROM records WHERE file_id NOT IN (
        SELECT file_id FROM records GROUP BY 1
        HAVING count(DISTINCT id_barrio) < count(*)
            OR max(length(tipo_objeto)) > 50 OR max(length(nombre_barrio)) > 100))"""

PROVINCE_AFTER_RELOAD = f"""{_WITH_VALID_LINES}
SELECT * EXCLUDE (modified_at) FROM sound
WHERE file_id NOT IN (SELECT file_id FROM sound QUALIFY file_id > min(file_id) OVER (PARTITION BY id_barrio))"""

PROVINCE_AFTER_UPSERTS = f"""{_WITH_VALID_LINES}
SELECT * FROM sound QUALIFY row_number() OVER (PARTITION BY id_barrio ORDER BY modified_at DESC, file_id DESC) = 1"""
