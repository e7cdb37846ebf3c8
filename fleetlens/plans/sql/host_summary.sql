-- with: _fleet_base
SELECT * FROM summary
