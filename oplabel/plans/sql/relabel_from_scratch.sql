-- Every row gets its key's winner over all keys, or NULL.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
win as (select request_uri, verb, arg_min(id, (-strlen(regexp), regexp, id)) as op_id,
  count(*)::bigint as n_candidates from cand group by request_uri, verb)
select e.audit_id, e.testrun_id, w.op_id as op_id, e.stage, e.level, e.verb, e.request_uri, e.user_agent, e.test_name, e.requestkind, e.requestapiversion, e.requestmeta, e.requestspec, e.requeststatus, e.responsekind, e.responseapiversion, e.responsemeta, e.responsespec, e.responsestatus, e.request_ts, e.stage_ts from audit_events e left join win w using (request_uri, verb)
