CASE WHEN abs(effect_size) < 0.2 THEN 'Small' WHEN abs(effect_size) < 0.5 THEN 'Medium'
     WHEN effect_size IS NOT NULL THEN 'Large' END
