{{ load_summary(DATE '2026-01-01') }}
