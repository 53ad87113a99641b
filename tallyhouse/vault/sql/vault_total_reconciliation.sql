SELECT * FROM $validate_vault WHERE position = 26
