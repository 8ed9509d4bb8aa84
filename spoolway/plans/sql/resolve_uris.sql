SELECT operator_id, coalesce(fs_uri, own_server) AS file_system, plain_path,
       CASE WHEN own_server IS NULL OR fs_uri IS NULL THEN 'ok'
            WHEN NOT prefix(fs_uri, scheme || '://') THEN 'scheme_mismatch'
            WHEN split_part(fs_uri, '/', 3) <> authority THEN 'authority_mismatch' ELSE 'ok' END AS status
FROM resolved_operators
WHERE path_param IS NOT NULL
