-- Every pending key with why it can or cannot be labelled.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
win as (select request_uri, verb, min(method) as method,
  arg_min(id, (-strlen(regexp), regexp, id)) as op_id, arg_min(regexp, (-strlen(regexp), regexp, id)) as regexp,
  max(strlen(regexp))::int as pattern_bytes, count(*)::bigint as n_candidates from cand group by request_uri, verb),
uris as (select distinct request_uri from audit_events where op_id is null),
pats as (select distinct regexp from api_operations),
m as (select u.request_uri, p.regexp from uris u join pats p on regexp_matches(u.request_uri, p.regexp)),
pk as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method, count(*) filter (where op_id is null) as n_pending
       from audit_events group by request_uri, verb having count(*) filter (where op_id is null) > 0),
st as (select pk.request_uri, pk.verb, pk.n_pending, case
    when pk.request_uri not in (select request_uri from m) then 'no_pattern'
    when pk.method is null then 'unknown_verb'
    when w.n_candidates is null then 'no_operation'
    when w.n_candidates > 1 then 'ambiguous' else 'unique' end as status, w.op_id
  from pk left join win w using (request_uri, verb))
select request_uri, verb, status, op_id from st
