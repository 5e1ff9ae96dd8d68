SELECT run_id, run_started_at, local_ts FROM {slots_of_runs} s
