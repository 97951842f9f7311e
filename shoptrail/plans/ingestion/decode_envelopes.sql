SELECT delivery_id, message_id, status, payload FROM (${decoded_envelopes})
