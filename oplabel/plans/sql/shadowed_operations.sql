-- Catalog patterns that lose keys to longer ones, and whether the winner fits all of their keys.
with keys as (select distinct request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events),
fits as (select distinct k.request_uri, k.verb, o.method, o.regexp from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
won as (select request_uri, verb, arg_min(regexp, (-strlen(regexp), regexp)) as rival from fits group by all),
met as (select f.method, f.regexp, w.rival, count(*) as n from fits f join won w using (request_uri, verb) group by all),
totals as (select method, regexp, sum(n)::bigint as n_keys, coalesce(sum(n) filter (regexp = rival), 0)::bigint as n_won from met group by all),
shared as (select f.method, f.regexp, g.regexp as rival, count(*) as n from fits f join fits g using (request_uri, verb, method) group by all),
named as (select method, regexp, list_sort(list(distinct id)) as ids from api_operations group by all)
select method, regexp, rival, ids, n_keys, n_won, met.n as n_lost, shared.n = n_keys as always_beaten
from met join totals using (method, regexp) join shared using (method, regexp, rival) join named using (method, regexp)
where regexp != rival
