-- with: _audit_base
SELECT * FROM new_hosts
