SELECT batch_id, page, attempt, json_array_length(body)::BIGINT AS records
FROM {{page_replies}}
