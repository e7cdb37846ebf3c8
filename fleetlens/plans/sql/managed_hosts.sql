-- with: _inventory_base
SELECT * FROM managed
