SELECT id, symbol FROM {{cleaned_history}}
