SELECT g.* FROM {build_slot_grid} g
WHERE NOT EXISTS (
    SELECT 1 FROM {readings} r WHERE r.site = g.site AND r.zone = g.zone AND r.ts = g.ts
)
