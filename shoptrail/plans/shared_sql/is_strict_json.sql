-- DuckDB's parser also lets trailing commas, NaN and Infinity through.
(json_valid(data) AND NOT regexp_matches(
    regexp_replace(data, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'))
