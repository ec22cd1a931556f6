{{ with_extra_snapshots({{ run_full_load }}; {{ clean_inventory }}) }}
