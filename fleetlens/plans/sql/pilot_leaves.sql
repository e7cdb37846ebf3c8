-- with: _fleet_base
SELECT * FROM leaves
