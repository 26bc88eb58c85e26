-- Working minutes are added up day by day.
SELECT order_id, shipment_id, seconds_taken / 60 AS elapsed_minutes,
    seconds_taken / 60 - if(seconds_taken > 36000 AND stop::DATE > start::DATE, 600, 0)
        AS report_minutes,
    list_sum([
        greatest(0, date_diff(
            'second',
            greatest(start, midnight + INTERVAL 8 HOUR),
            least(stop, midnight + INTERVAL 22 HOUR)
        ))
        FOR midnight IN generate_series(start::DATE, stop::DATE, INTERVAL 1 DAY)
    ])::BIGINT / 60 AS working_minutes
FROM (SELECT *, order_placed_at AS start, delivered_time AS stop FROM priority_pairs)
WHERE seconds_taken > 0
