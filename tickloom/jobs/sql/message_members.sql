-- The top-level members of every message that is a JSON object. Of a repeated key, the last.
SELECT m.seq, j.key, j.type, j.value ->> '$' AS member
FROM (SELECT seq, if(is_json AND is_object, text, '{}') AS text FROM {{parsed_messages}}) m,
     json_each(m.text) j
QUALIFY row_number() OVER (PARTITION BY m.seq, j.key ORDER BY j.id DESC) = 1
