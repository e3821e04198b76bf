SELECT * FROM {{versions}}
