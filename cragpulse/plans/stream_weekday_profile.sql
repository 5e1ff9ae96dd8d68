SELECT * FROM {weekday_profile} w
