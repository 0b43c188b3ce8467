SELECT * FROM {input} WHERE year(snapshot_date) - season BETWEEN 0 AND 2
