-- Rounds of 500 eligible requests in audit_id order, with key coverage after each round.
with keys as (select request_uri, verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method from audit_events where op_id is null group by request_uri, verb),
cand as (select distinct k.request_uri, k.verb from keys k join api_operations o
         on o.method = k.method and regexp_matches(k.request_uri, o.regexp)),
pending as (select audit_id, request_uri, verb from audit_events where op_id is null),
eligible as (select distinct p.audit_id from pending p join cand c using (request_uri, verb)),
rounds as (select audit_id, ((row_number() over (order by audit_id) - 1) // 500 + 1) as round_no from eligible),
rows_r as (select p.*, r.round_no from pending p left join rounds r using (audit_id)),
per_round as (select round_no, count(distinct audit_id) as requests_labelled, count(*) as rows_labelled
              from rows_r where round_no is not null group by round_no),
had as (select distinct request_uri, verb from audit_events where op_id is not null),
per_key as (select request_uri, verb, min(round_no) as first_round,
                   case when count(*) = count(round_no) then max(round_no) end as last_round
            from rows_r group by request_uri, verb),
found_at as (select first_round as round_no, count(*) as n from per_key k
             where first_round is not null and not exists (select 1 from had h where h.request_uri = k.request_uri and h.verb = k.verb)
             group by first_round),
cleared_at as (select last_round as round_no, count(*) as n from per_key where last_round is not null group by last_round),
cov as (select (select count(*) from had) as found, (select count(*) from per_key) as not_found)
select p.round_no::int as round_no, p.requests_labelled::bigint as requests_labelled, p.rows_labelled::bigint as rows_labelled,
  (cov.found + sum(coalesce(f.n, 0)) over (order by p.round_no))::bigint as found,
  (cov.not_found - sum(coalesce(c.n, 0)) over (order by p.round_no))::bigint as not_found
from per_round p left join found_at f using (round_no) left join cleared_at c using (round_no), cov
