{{ after_load(DATE '2026-01-01'; {{ inventory_balance(DATE '2026-01-01') }}) }}
