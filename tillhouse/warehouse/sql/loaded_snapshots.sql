{{ appended_snapshots(DATE '2026-01-01') }}
