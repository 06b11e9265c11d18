SELECT seq, octet_length(value)::INT AS n_bytes, reason
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
