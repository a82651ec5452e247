-- Keys with at least one unlabelled row.
select request_uri, verb, count(*) filter (where op_id is null)::bigint as n_pending, count(*)::bigint as n_rows
from audit_events group by request_uri, verb having count(*) filter (where op_id is null) > 0
