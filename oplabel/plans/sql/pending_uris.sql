-- Distinct URIs of unlabelled rows, with their pending row counts.
select request_uri, count(*)::bigint as n_pending
from audit_events where op_id is null group by request_uri
