SELECT count(*)::BIGINT AS lines,
       octet_length(encode(arg_min(value, line_no)))::BIGINT AS key_bytes,
       coalesce(octet_length(encode(arg_min(value, line_no))) IN (16, 24, 32), false) AS usable
FROM cipher_key
