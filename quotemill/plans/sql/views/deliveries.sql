-- Every delivery, and whether its payload is a JSON object.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
    coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', false) AS is_object,
    if(is_object, payload, '{}') AS doc
FROM topic_messages
