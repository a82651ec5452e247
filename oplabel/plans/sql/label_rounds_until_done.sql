-- Rounds of 500 eligible keys in key order, with coverage after each round.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select k.request_uri, k.verb from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
eligible as (select distinct request_uri, verb from cand),
rounds as (select request_uri, verb, ((row_number() over (order by request_uri, verb) - 1) // 500 + 1) as round_no from eligible),
per_key as (select request_uri, verb, count(*) filter (where op_id is null) as n_pending,
                   bool_or(op_id is not null) as had_label from audit_events group by request_uri, verb),
per_round as (select round_no, count(*) as keys_labelled, sum(n_pending) as rows_labelled,
                     count(*) filter (where not had_label) as new_found
              from rounds join per_key using (request_uri, verb) group by round_no),
cov as (select count(*) filter (where had_label) as found, count(*) filter (where n_pending > 0) as not_found from per_key)
select round_no::int as round_no, keys_labelled::bigint as keys_labelled, rows_labelled::bigint as rows_labelled,
  (cov.found + sum(new_found) over (order by round_no))::bigint as found,
  (cov.not_found - sum(keys_labelled) over (order by round_no))::bigint as not_found
from per_round, cov
