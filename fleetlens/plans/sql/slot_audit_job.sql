-- with: _audit_base
SELECT * FROM idle
