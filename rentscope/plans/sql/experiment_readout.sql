WITH {{decisions}}
SELECT * FROM decisions
