SELECT sink_id, n // 100 AS file_num,
       (path_param).replace('%HOST', concat(runtime.host_name)).replace('%PROCID', concat(runtime.process_name))
           .replace('%PEID', concat(runtime.element_no)).replace('%PELAUNCHNUM', concat(runtime.launch_count))
           .replace('%TIME', (coalesce(nullif(time_format, ''), 'yyyyMMdd_HHmmss'))
               .replace('yyyy', strftime(ts, '%Y')).replace('MM', strftime(ts, '%m')).replace('dd', strftime(ts, '%d'))
               .replace('HH', strftime(ts, '%H')).replace('mm', strftime(ts, '%M')).replace('ss', strftime(ts, '%S'))
               .replace('SSS', strftime(ts, '%g')))
           .replace('%FILENUM', file_num::VARCHAR) AS file_name
FROM sink_rows JOIN operator_configs ON operator_id = sink_id
WHERE n % 100 = 0 AND op_kind = 'sink' AND path_param <> ''
