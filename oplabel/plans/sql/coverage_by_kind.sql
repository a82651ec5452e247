-- Operations per group, version and kind, those hit after overwrite labelling, and those hit by tests.
with labelled as (with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
win as (select request_uri, verb, arg_min(id, (-strlen(regexp), regexp, id)) as op_id,
  count(*)::bigint as n_candidates from cand group by request_uri, verb)
select e.* replace (coalesce(w.op_id, e.op_id) as op_id) from audit_events e left join win w using (request_uri, verb)),
hits as (select op_id, bool_or(test_name is not null) as tested from labelled where op_id is not null group by op_id)
select o."group", o.version, o.kind, count(distinct o.id)::bigint as n_operations,
       count(distinct h.op_id)::bigint as n_hit, count(distinct case when h.tested then h.op_id end)::bigint as n_tested
from api_operations o left join hits h on h.op_id = o.id group by all
