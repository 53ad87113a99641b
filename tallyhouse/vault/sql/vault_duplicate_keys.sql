SELECT * FROM $validate_vault WHERE position BETWEEN 17 AND 21
