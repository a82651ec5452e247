-- Pending URIs by how many distinct patterns are found in them.
with uris as (select distinct request_uri from audit_events where op_id is null),
pats as (select distinct regexp from api_operations),
m as (select u.request_uri, p.regexp from uris u join pats p on regexp_matches(u.request_uri, p.regexp)),
c as (select u.request_uri, count(m.regexp) as n from uris u left join m on u.request_uri = m.request_uri group by u.request_uri)
select n::bigint as n_matches, count(*)::bigint as n_uris from c group by n
