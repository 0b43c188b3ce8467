-- uses: requests, ruled
SELECT
    request_id,
    predicted,
    if(predicted = 'Home Run', 0.6, 0.4 / 3) AS p_home_run,
    if(predicted = 'Extra-Base Hit', 0.6, 0.4 / 3) AS p_extra_base_hit,
    if(predicted = 'Single', 0.6, 0.4 / 3) AS p_single,
    if(predicted = 'Out', 0.6, 0.4 / 3) AS p_out
FROM ruled
