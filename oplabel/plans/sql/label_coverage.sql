-- Distinct keys with a labelled row and with an unlabelled row.
select count(distinct (request_uri, verb)) filter (where op_id is not null)::bigint as found,
       count(distinct (request_uri, verb)) filter (where op_id is null)::bigint as not_found
from audit_events
