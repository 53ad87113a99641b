SELECT * FROM $validate_vault WHERE position BETWEEN 22 AND 25
