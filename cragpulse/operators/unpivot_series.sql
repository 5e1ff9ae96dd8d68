WITH s AS (SELECT *, unnest(generate_series(1, len(zone_names))) AS i FROM {split_zones} z)
SELECT time, gym_name, run_id, zone_names[i] AS name, zone_values[i] AS occupancy FROM s
