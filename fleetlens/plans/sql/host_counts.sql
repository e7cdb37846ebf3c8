-- with: _fleet_base
SELECT * FROM host_counts
