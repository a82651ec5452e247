-- Operations that exactly one of two successive test runs hits.
with labelled as (with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
win as (select request_uri, verb, arg_min(id, (-strlen(regexp), regexp, id)) as op_id,
  count(*)::bigint as n_candidates from cand group by request_uri, verb)
select e.* replace (coalesce(w.op_id, e.op_id) as op_id) from audit_events e left join win w using (request_uri, verb)),
runs as (select testrun_id, lag(testrun_id) over (order by began nulls last, testrun_id) as before
  from (select testrun_id, min(request_ts) as began from audit_events where testrun_id is not null group by testrun_id)),
hits as (select distinct testrun_id, op_id from labelled
  where testrun_id is not null and op_id in (select id from api_operations))
select r.testrun_id, r.before as previous_testrun_id, h.op_id, 'gained' as change
from runs r join hits h on h.testrun_id = r.testrun_id
where r.before is not null and (r.before, h.op_id) not in (select (testrun_id, op_id) from hits)
union all
select r.testrun_id, r.before, h.op_id, 'lost' from runs r join hits h on h.testrun_id = r.before
where (r.testrun_id, h.op_id) not in (select (testrun_id, op_id) from hits)
