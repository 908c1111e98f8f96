"""Reference SQL for the CSV queries."""

from riskloom.sources.csv_columns import MEASURE_HEADERS

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'
_NUMBER_PATTERN = r"[+-]?(inf|infinity|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)"

CSV_CELLS = f"""
    filled AS (
        SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
            if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) || ','
                AS terminated
        FROM csv_lines WHERE line_text <> ''),
    parted AS (
        SELECT file_id, line_no, is_header,
            CASE WHEN regexp_full_match(terminated, '(?:{_FIELD_PATTERN})+') THEN
                [if(part LIKE '"%', replace(part[2:-2], '""', '"'), part)
                 FOR part IN regexp_extract_all(terminated, '{_FIELD_PATTERN}', 1)] END AS fields
        FROM filled),
    headers AS (
        SELECT file_id, coalesce(fields, []) AS names
        FROM (SELECT DISTINCT file_id FROM csv_lines)
        LEFT JOIN (SELECT * FROM parted WHERE is_header) USING (file_id)),
    data AS (
        SELECT *, fields IS NULL OR len(fields) > len(names) AS malformed
        FROM parted JOIN headers USING (file_id) WHERE NOT is_header),
    cells AS (
        SELECT file_id, line_no, slot, names[slot] AS name, list_position(names, name) = slot AS binds,
            lower(trim(coalesce(fields[slot], ''), ' ')) AS cell,
            cell IN ('', 'na', 'n/a', 'nan', 'null') AS missing,
            regexp_full_match(cell, '{_NUMBER_PATTERN}') AS is_number
        FROM (SELECT *, generate_subscripts(names, 1) AS slot FROM data)),
    verdicts AS (
        SELECT file_id, (SELECT count(*) FROM data WHERE data.file_id = headers.file_id) AS data_lines,
            len(names)::INTEGER AS column_count,
            len([n FOR n IN {list(MEASURE_HEADERS)} IF n NOT IN names])::INTEGER AS absent_columns,
            CASE WHEN 'Class' IN names THEN 'Class' WHEN 'default' IN names THEN 'default' END
                AS label_column,
            CASE WHEN file_id NOT IN (SELECT file_id FROM data) THEN 'empty'
                WHEN file_id IN (SELECT file_id FROM data WHERE malformed) THEN 'malformed'
                WHEN absent_columns > 0 THEN 'absent_column'
                WHEN file_id IN (
                    SELECT file_id FROM cells
                    WHERE binds AND name IN {MEASURE_HEADERS} AND NOT missing AND NOT is_number)
                    THEN 'bad_number'
                WHEN label_column IS NULL THEN 'no_label' ELSE 'ok' END AS verdict
        FROM headers)"""

FILE_VERDICTS = f"WITH {CSV_CELLS} SELECT * FROM verdicts"

COLUMN_TYPES = f"""
WITH {CSV_CELLS}
SELECT file_id, (slot - 1)::INTEGER AS column_no, if(name = 'Class', 'default', name) AS column_name,
    CASE WHEN bool_or(NOT missing AND NOT is_number) THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
        ELSE 'double' END AS inferred_type,
    count(*) FILTER (missing) AS missing_fields,
    count(*) FILTER (NOT missing AND NOT is_number) AS text_fields
FROM cells JOIN verdicts USING (file_id) WHERE verdict <> 'malformed' GROUP BY file_id, slot, name"""
