-- Every verb of the log with the method it selects.
select verb, case when verb in ('get','list','proxy') then 'get' when verb = 'patch' then 'patch' when verb = 'update' then 'put' when verb = 'create' then 'post' when verb in ('delete','deletecollection') then 'delete' when verb in ('watch','watchlist') then 'watch' end as method, count(*)::bigint as n_rows from audit_events group by verb
