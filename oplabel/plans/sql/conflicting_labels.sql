-- Keys carrying two or more distinct labels.
select request_uri, verb, list_sort(list(distinct op_id) filter (where op_id is not null)) as labels,
       max(op_id) as replay_label, count(*)::bigint as n_rows
from audit_events group by request_uri, verb having count(distinct op_id) >= 2
