SELECT * FROM $scan_csv_lenient WHERE ano = 2025
