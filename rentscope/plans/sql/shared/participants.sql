-- The users of arms A and B, once each; those with a usable outcome; those with a usable time.
participants AS (SELECT DISTINCT * FROM experiment_users WHERE arm IN ('A', 'B')),
outcomes AS (SELECT * FROM participants WHERE converted IN (0, 1)),
visits AS (SELECT * FROM participants WHERE isfinite(time_on_page))
