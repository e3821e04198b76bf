-- An extended history equals one that is built from all loads at once.
SELECT * FROM {{versions}}
