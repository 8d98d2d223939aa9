-- The last effective feed change per customer key.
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
net AS (SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP, _change_type, _commit_version, _commit_timestamp FROM ranked WHERE rn = 1)
SELECT * FROM net
