SELECT site, zone, ts, fill_occupancy AS occupancy, fill_temp AS weather_temp
FROM {fill_context} f WHERE method IN ('left_edge', 'right_edge')
