-- with: _fleet_base
SELECT * FROM figures
