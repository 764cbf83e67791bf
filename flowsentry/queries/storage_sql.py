"""The storage queries in DuckDB SQL."""

STORED_RAW_FLOWS = "SELECT * FROM raw_flows"

# With a delimiter appended, a well-formed line consists entirely of (field, delimiter) pairs.
DATA_LINES = r"""
    SELECT *, coalesce(array_to_string(pieces, ''), '') = line || csv_delimiter AS well_formed
    FROM (
        SELECT *, regexp_extract_all(line || csv_delimiter,
                      '(?:"(?:[^"]|"")*"|[^"' || mark || ']*)' || mark) AS pieces
        FROM flow_lines
        JOIN (SELECT *, '\x{' || hex(unicode(csv_delimiter)) || '}' AS mark FROM dataset_registry)
            USING (dataset)
        WHERE line <> '' AND line <> csv_header)"""

REJECTED_LINES = f"""
    SELECT line_id, dataset, file_name, line,
           CASE WHEN NOT well_formed THEN 'bad_quotes'
                WHEN len(pieces) < 55 THEN 'too_few_fields'
                ELSE 'too_many_fields' END AS reason,
           CASE WHEN well_formed THEN len(pieces)::INT END AS field_count
    FROM ({DATA_LINES})
    WHERE NOT well_formed OR len(pieces) <> 55"""
