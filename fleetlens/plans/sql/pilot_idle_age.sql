-- with: _fleet_base
SELECT * FROM idle_ages
