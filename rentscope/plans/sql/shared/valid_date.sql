CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date_text AS DATE) END
