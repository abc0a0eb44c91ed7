-- Suffix and risk flag of both mail domains.
SELECT transaction_id,
       coalesce(lower(string_split(p_emaildomain, '.')[-1]), 'nan') AS p_suffix,
       coalesce(list_contains(risky, lower(p_emaildomain)), false)::INT AS p_is_risky,
       coalesce(lower(string_split(r_emaildomain, '.')[-1]), 'nan') AS r_suffix,
       coalesce(list_contains(risky, lower(r_emaildomain)), false)::INT AS r_is_risky
FROM (SELECT *, ['anon.example', 'veilmail.example', 'burnbox.test', 'nullpost.invalid'] AS risky
      FROM card_transactions)
