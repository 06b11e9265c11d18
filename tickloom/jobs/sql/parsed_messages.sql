-- Messages with their text. DuckDB accepts trailing commas, NaN and Infinity; strict JSON doesn't.
SELECT *,
       coalesce(json_valid(text) AND NOT regexp_matches(
           regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf'), false)
           AS is_json,
       regexp_matches(text, '^\s*\{') AS is_object
FROM (SELECT *, try(decode(value)) AS text FROM tick_messages)
