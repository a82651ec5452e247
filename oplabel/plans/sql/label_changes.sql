-- Rows whose label the overwrite labelling changes.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
win as (select request_uri, verb, arg_min(id, (-strlen(regexp), regexp, id)) as op_id,
  count(*)::bigint as n_candidates from cand group by request_uri, verb)
select e.audit_id, e.stage, e.request_uri, e.verb, e.op_id as old_op_id, w.op_id as new_op_id
from audit_events e join win w using (request_uri, verb) where e.op_id is distinct from w.op_id
