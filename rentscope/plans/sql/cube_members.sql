WITH {{cubes}}
SELECT * FROM members
