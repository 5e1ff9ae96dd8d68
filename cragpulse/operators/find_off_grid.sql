SELECT DISTINCT site, zone, ts FROM {on_grid} g WHERE NOT on_grid
