-- Every pending URI with each distinct pattern found in it; NULL when none.
with uris as (select distinct request_uri from audit_events where op_id is null),
pats as (select distinct regexp from api_operations),
m as (select u.request_uri, p.regexp from uris u join pats p on regexp_matches(u.request_uri, p.regexp))
select u.request_uri, m.regexp from uris u left join m on u.request_uri = m.request_uri
