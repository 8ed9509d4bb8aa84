-- Operator settings with the parts of their path, and the absolute path that it means.
SELECT *, nullif(regexp_extract(path_param, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1), '') AS scheme,
       split_part(path_param, '/', 3) AS authority,
       scheme || '://' || if(authority = '', '/', authority) AS own_server,
       regexp_replace(path_param, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/?', '/') AS plain_path,
       if(prefix(plain_path, '/'), '', '/user/flow/') || regexp_replace(nullif(plain_path, ''), '(.)/$', '\1') AS path
FROM operator_configs
