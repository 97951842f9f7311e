SELECT user_id, purchase_count, summed_value FROM (${spend_log})
