SELECT operator_id, job_id, if(op_kind = 'source', 'input', 'output') AS register_type, plain_path AS file_name,
       coalesce(fs_uri, own_server) AS server_uri
FROM resolved_operators
WHERE op_kind IN ('source', 'sink') AND NOT has_input AND path_param <> '' AND server_uri IS NOT NULL
