{{ on_deltas({{ run_full_load }}) }}
