-- with: _rollout_base
SELECT l.cloud, l.snapshot_ts, l.ip, l.line_no, l.line,
       CASE WHEN starts_with(l.line, '#/usr/local/bin/create-mount.sh') THEN substr(l.line, 2)
            ELSE l.line END AS new_line,
       starts_with(l.line, '#/usr/local/bin/create-mount.sh') AS edited
FROM lines l JOIN mount_plan p USING (cloud, snapshot_ts, ip)
WHERE p.changed
