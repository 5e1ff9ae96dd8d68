SELECT site, zone, ts, method, CAST(donors AS INTEGER) AS donors FROM {fill_context} f
