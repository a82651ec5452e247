-- Candidate (method, pattern) pairs of a pending key held by several catalog rows.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb, o.method, o.regexp, o.id from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp))
select request_uri, verb, method, regexp, list_sort(list(id)) as ids from cand
group by request_uri, verb, method, regexp having count(*) > 1
