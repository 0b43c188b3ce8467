-- uses: requests, ruled
SELECT DISTINCT
    request_id,
    requested_at,
    predicted,
    0.6::DOUBLE AS confidence,
    replace(lower(predicted), ' ', '-') AS outcome_slug
FROM ruled JOIN swing_requests USING (request_id)
