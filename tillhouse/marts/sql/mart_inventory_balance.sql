{{ inventory_balance(DATE '2025-03-31') }}
