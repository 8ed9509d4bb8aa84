SELECT DISTINCT *,
       nullif(regexp_extract(message, '(?s)^([0-9]{1,15}) bytes successfully copied from .+ to .+ \.$', 1),
           '')::BIGINT AS size,
       CASE WHEN size IS NOT NULL THEN if(regexp_matches(message, '^[0-9]+ bytes successfully copied from /'),
           'upload', 'download')
            WHEN prefix(message, 'ERROR :') THEN 'error' ELSE 'other' END AS outcome
FROM transfer_log
