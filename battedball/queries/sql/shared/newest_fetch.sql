SELECT * FROM {input} WHERE snapshot_date = (SELECT max(snapshot_date) FROM result_pages)
