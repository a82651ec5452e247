-- Each label's keys numbered in key order and cut into chunks of 1000.
select op_id, request_uri, verb, row_number() over (partition by op_id order by request_uri, verb)::bigint as position,
       ((row_number() over (partition by op_id order by request_uri, verb) - 1) // 1000)::int as chunk
from (select distinct op_id, request_uri, verb from audit_events where op_id is not null)
