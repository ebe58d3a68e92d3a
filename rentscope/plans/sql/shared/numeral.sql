CASE WHEN json_type(raw_value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       OR regexp_full_match(json_extract_string(raw_value, '$'), '[+-]?(\d+(\.\d*)?|\.\d+)')
     THEN json_extract_string(raw_value, '$') END
