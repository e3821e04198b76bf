SELECT * FROM {{stored_silver}} WHERE country = 'OSTMARROW'
