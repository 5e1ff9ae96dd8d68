SELECT run_id, local_ts, slot_ts, stored, runs_in_slot FROM {slots_of_runs} s
