SELECT gym_name AS site, lat, lon FROM gyms
