SELECT * EXCLUDE (batch_id, had_price) FROM {{cleaned_history}} WHERE had_price
