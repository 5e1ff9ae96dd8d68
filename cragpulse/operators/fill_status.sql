SELECT site, zone, ts, fill_status AS weather_status FROM {fill_context} f WHERE donors > 0
