-- Completed and failed requests per label, and exact percentiles of their duration in milliseconds.
with labelled as (with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
win as (select request_uri, verb, arg_min(id, (-strlen(regexp), regexp, id)) as op_id,
  count(*)::bigint as n_candidates from cand group by request_uri, verb)
select e.* replace (coalesce(w.op_id, e.op_id) as op_id) from audit_events e left join win w using (request_uri, verb)),
done as (select op_id, (epoch_us(stage_ts) - epoch_us(request_ts))::double / 1000 as ms,
  json_type(responsestatus, '$.code') in ('BIGINT', 'UBIGINT', 'DOUBLE')
    and try_cast(json_extract_string(responsestatus, '$.code') as double) >= 400 as failed
  from labelled where stage = 'ResponseComplete')
select op_id, count(*)::bigint as n_requests, count_if(failed)::bigint as n_failed, quantile_disc(ms, 0.5) as p50_ms,
       quantile_disc(ms, 0.95) as p95_ms, quantile_disc(ms, 0.99) as p99_ms
from done group by op_id
