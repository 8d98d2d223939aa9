-- Customer silver after the whole feed as one batch, default clauses.
WITH ranked AS (
    SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP, _change_type, _commit_version, _commit_timestamp, ROW_NUMBER() OVER (
        PARTITION BY IdCliente
        ORDER BY _commit_version DESC NULLS LAST,
                 CASE _change_type WHEN 'delete' THEN 3 WHEN 'update_postimage' THEN 2 WHEN 'insert' THEN 1 ELSE 0 END DESC,
                 IdCliente DESC NULLS LAST,
                 FlEmail DESC NULLS LAST,
                 FlTwitch DESC NULLS LAST,
                 FlYouTube DESC NULLS LAST,
                 FlBlueSky DESC NULLS LAST,
                 FlInstagram DESC NULLS LAST,
                 QtdePontos DESC NULLS LAST,
                 DtCriacao DESC NULLS LAST,
                 DtAtualizacao DESC NULLS LAST,
                 OP DESC NULLS LAST,
                 _change_type DESC NULLS LAST,
                 _commit_version DESC NULLS LAST,
                 _commit_timestamp DESC NULLS LAST) AS rn
    FROM clientes_feed
    WHERE _change_type <> 'update_preimage'
),
net AS (SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP, _change_type, _commit_version, _commit_timestamp FROM ranked WHERE rn = 1),
silver AS (SELECT IdCliente AS IdCustomer, FlEmail AS HasEmail, FlTwitch AS UsesTwitch, FlYoutube AS UsesYoutube, FlBlueSky AS UsesBlueSky, Flinstagram AS HasInstagram, QtdePontos AS AmountPoints, DtCriacao AS DateCreate, DtAtualizacao AS DateUpdate FROM clientes_full),
n AS (SELECT IdCliente AS IdCustomer, FlEmail AS HasEmail, FlTwitch AS UsesTwitch, FlYoutube AS UsesYoutube, FlBlueSky AS UsesBlueSky, Flinstagram AS HasInstagram, QtdePontos AS AmountPoints, DtCriacao AS DateCreate, DtAtualizacao AS DateUpdate, _change_type FROM net)
SELECT s.* FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.IdCustomer = s.IdCustomer AND n._change_type IN ('delete', 'update_postimage'))
UNION ALL
SELECT n.* EXCLUDE (_change_type) FROM silver s JOIN n ON n.IdCustomer = s.IdCustomer WHERE n._change_type IN ('update_postimage')
UNION ALL
SELECT n.* EXCLUDE (_change_type) FROM n
WHERE n._change_type IN ('insert', 'update_postimage') AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.IdCustomer = n.IdCustomer)
