-- Pending URIs in which no pattern is found.
with uris as (select distinct request_uri from audit_events where op_id is null),
pats as (select distinct regexp from api_operations),
m as (select u.request_uri, p.regexp from uris u join pats p on regexp_matches(u.request_uri, p.regexp))
select request_uri, count(*)::bigint as n_pending, list_sort(list(distinct verb)) as verbs
from audit_events where op_id is null and request_uri not in (select request_uri from m)
group by request_uri
