SELECT source_system, source_id, decoded, (octet_length(data) - strlen(decoded))::INT AS dropped_bytes
FROM decoded_fields
