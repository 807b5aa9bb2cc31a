SELECT documentId, submissionDate,
       (SELECT octet_length(encode(arg_min(value, line_no))) FROM cipher_key)::BIGINT AS key_bytes
FROM pings WHERE docType = 'testpilottest' AND appName = 'Firefox'
