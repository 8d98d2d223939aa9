-- clientes bronze after merging every clientes_cdc row as one batch.
WITH ranked AS (
    SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP, ROW_NUMBER() OVER (
        PARTITION BY IdCliente
        ORDER BY DtAtualizacao DESC NULLS LAST,
                 CASE OP WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
                 IdCliente DESC NULLS LAST,
                 FlEmail DESC NULLS LAST,
                 FlTwitch DESC NULLS LAST,
                 FlYouTube DESC NULLS LAST,
                 FlBlueSky DESC NULLS LAST,
                 FlInstagram DESC NULLS LAST,
                 QtdePontos DESC NULLS LAST,
                 DtCriacao DESC NULLS LAST,
                 DtAtualizacao DESC NULLS LAST,
                 OP DESC NULLS LAST) AS rn
    FROM clientes_cdc
),
w AS (SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP FROM ranked WHERE rn = 1)
SELECT t.* FROM clientes_full t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.IdCliente = t.IdCliente AND w.OP IN ('D', 'U'))
UNION ALL
SELECT w.* FROM clientes_full t JOIN w ON w.IdCliente = t.IdCliente WHERE w.OP IN ('U')
UNION ALL
SELECT w.* FROM w
WHERE w.OP IN ('I', 'U') AND NOT EXISTS (SELECT 1 FROM clientes_full t WHERE t.IdCliente = w.IdCliente)
