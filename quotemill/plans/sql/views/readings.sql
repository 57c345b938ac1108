-- Indicator readings with plain UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(processed_at)) AS processed_at,
    make_timestamp(epoch_us(arrived_at)) AS arrived_at)
FROM indicator_inbox
