-- transacoes bronze after merging every transacoes_cdc row as one batch.
WITH ranked AS (
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP, ROW_NUMBER() OVER (
        PARTITION BY IdTransacao
        ORDER BY DtCriacao DESC NULLS LAST,
                 CASE OP WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
                 IdTransacao DESC NULLS LAST,
                 IdCliente DESC NULLS LAST,
                 DtCriacao DESC NULLS LAST,
                 QtdePontos DESC NULLS LAST,
                 DescSistemaOrigem DESC NULLS LAST,
                 OP DESC NULLS LAST) AS rn
    FROM transacoes_cdc
),
w AS (SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM ranked WHERE rn = 1)
SELECT t.* FROM transacoes_full t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.IdTransacao = t.IdTransacao AND w.OP IN ('D', 'U'))
UNION ALL
SELECT w.* FROM transacoes_full t JOIN w ON w.IdTransacao = t.IdTransacao WHERE w.OP IN ('U')
UNION ALL
SELECT w.* FROM w
WHERE w.OP IN ('I', 'U') AND NOT EXISTS (SELECT 1 FROM transacoes_full t WHERE t.IdTransacao = w.IdTransacao)
