{{ mart_totals(DATE '2025-03-31') }}
