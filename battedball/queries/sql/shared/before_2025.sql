SELECT * FROM {input} WHERE season < 2025
