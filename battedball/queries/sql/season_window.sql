SELECT DISTINCT page_id, snapshot_date, season
FROM result_pages
WHERE year(snapshot_date) - season BETWEEN 0 AND 2
