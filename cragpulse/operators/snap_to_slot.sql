SELECT run_id, local_ts, slot_ts FROM {slots_of_runs} s
