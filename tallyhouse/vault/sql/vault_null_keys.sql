SELECT * FROM $validate_vault WHERE position BETWEEN 11 AND 16
