-- Unlabelled rows of a request get the best candidate of any of its pending keys.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
req as (select p.audit_id, arg_min(c.id, (-strlen(c.regexp), c.regexp, c.id)) as op_id
  from (select distinct audit_id, request_uri, verb from audit_events where op_id is null) p
  join cand c using (request_uri, verb) group by p.audit_id)
select e.audit_id, e.testrun_id, coalesce(e.op_id, r.op_id) as op_id, e.stage, e.level, e.verb, e.request_uri, e.user_agent, e.test_name, e.requestkind, e.requestapiversion, e.requestmeta, e.requestspec, e.requeststatus, e.responsekind, e.responseapiversion, e.responsemeta, e.responsespec, e.responsestatus, e.request_ts, e.stage_ts from audit_events e left join req r using (audit_id)
