-- Pending keys with several candidate rows, with the winner.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
win as (select request_uri, verb, min(method) as method,
  arg_min(id, (-strlen(regexp), regexp, id)) as op_id, arg_min(regexp, (-strlen(regexp), regexp, id)) as regexp,
  max(strlen(regexp))::int as pattern_bytes, count(*)::bigint as n_candidates from cand group by request_uri, verb),
ids as (select request_uri, verb, list_sort(list(id)) as ids from cand group by request_uri, verb)
select w.request_uri, w.verb, w.method, i.ids, w.op_id, w.regexp, w.pattern_bytes
from win w join ids i using (request_uri, verb) where w.n_candidates > 1
