-- The current version of each plant's base peak power.
FROM plant_params QUALIFY param_id = max(param_id) OVER (PARTITION BY plant_id)
