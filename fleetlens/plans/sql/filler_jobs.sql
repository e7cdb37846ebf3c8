-- with: _fleet_base
SELECT * FROM fillers
