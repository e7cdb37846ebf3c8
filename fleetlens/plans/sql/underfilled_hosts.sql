-- with: _audit_base
SELECT cloud, snapshot_ts, ip, payloads, pilots, cpus FROM audit
WHERE payloads < pilots OR payloads = 0
