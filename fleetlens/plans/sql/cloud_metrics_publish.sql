-- with: _fleet_base
SELECT cloud AS entity, snapshot_ts AS ts, s.name, 'Belle-servers' AS cluster,
       'BelleJobs' AS metric_group,
       CASE s.figure
         WHEN 'payload_jobs' THEN payload_jobs WHEN 'filler_jobs' THEN filler_jobs
         WHEN 'all_jobs' THEN all_jobs WHEN 'cpus' THEN cpus
         WHEN 'payload_ratio' THEN payload_ratio WHEN 'filler_ratio' THEN filler_ratio
         WHEN 'slot_ratio' THEN slot_ratio WHEN 'vms' THEN vms
         WHEN 'avg_idle_min' THEN avg_idle_min ELSE stalled_vms END::BIGINT AS value,
       s.unit, NULL::BIGINT AS ttl_s
FROM figures
CROSS JOIN (VALUES ('payload_jobs', 'basf2_jobs', 'Amount'), ('filler_jobs', 'filler_jobs', 'Amount'),
                   ('all_jobs', 'all_jobs', 'Amount'), ('cpus', 'CPUs', 'Amount'),
                   ('payload_ratio', 'basf2_ratio', 'Percentage'),
                   ('filler_ratio', 'filler_ratio', 'Percentage'),
                   ('slot_ratio', 'condor_ratio', 'Percentage'), ('vms', 'number_VMs', 'Amount'),
                   ('avg_idle_min', 'average_runtime_without_basf2', 'minutes'),
                   ('stalled_vms', 'VMs_with_pilots_without_basf2', 'Amount')) s(figure, name, unit)
