-- Distinct labels with their keys and rows.
select op_id, count(distinct (request_uri, verb))::bigint as n_keys, count(*)::bigint as n_rows
from audit_events where op_id is not null group by op_id
