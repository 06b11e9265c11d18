-- The valid messages as ticks.
SELECT seq AS id, * EXCLUDE (seq, value, reason) FROM {{decoded_messages}} WHERE reason IS NULL
