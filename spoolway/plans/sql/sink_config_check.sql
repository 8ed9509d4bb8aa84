WITH checked AS (
    SELECT operator_id,
           coalesce(path_param, '') = '' AND NOT has_input AS no_name,
           path_param IS NOT NULL AND has_input AS two_names,
           list_count(limits) > 1 AS two_limits,
           list_count(limits) > 0 AND has_input AS limit_with_dynamic_name,
           list_min(limits) < 0 AS negative_limit,
           temp_file IS NOT NULL AND is_consistent AS temp_in_consistent,
           time_format = '' AS empty_time_format,
           contains(path_param, '%') AND NOT regexp_matches(path_param, known) AS bad_template,
           contains(temp_file, '%') AND NOT regexp_matches(temp_file, known) AS bad_temp_template
    FROM (SELECT *, [bytes_per_file, tuples_per_file, time_per_file] AS limits,
                 '%(HOST|PROCID|PEID|PELAUNCHNUM|TIME|FILENUM)' AS known
          FROM operator_configs)
    WHERE op_kind = 'sink'
)
SELECT operator_id, broken_rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (operator_id)) INTO NAME broken_rule VALUE is_broken)
WHERE is_broken
