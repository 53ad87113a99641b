SELECT * FROM $validate_vault WHERE position BETWEEN 1 AND 10
