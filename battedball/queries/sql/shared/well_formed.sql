SELECT * EXCLUDE (malformed) FROM {input} WHERE NOT malformed
