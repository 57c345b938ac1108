-- Frames with their payload as JSON, null if it is broken.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
    TRY_CAST(payload AS JSON) AS doc
FROM feed_frames
