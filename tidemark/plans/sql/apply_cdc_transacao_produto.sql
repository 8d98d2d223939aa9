-- transacao_produto bronze after merging every transacao_produto_cdc row as one batch.
WITH ranked AS (
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP, ROW_NUMBER() OVER (
        PARTITION BY IdTransacaoProduto
        ORDER BY VlProduto DESC NULLS LAST,
                 CASE OP WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
                 IdTransacaoProduto DESC NULLS LAST,
                 IdTransacao DESC NULLS LAST,
                 IdProduto DESC NULLS LAST,
                 QtdeProduto DESC NULLS LAST,
                 VlProduto DESC NULLS LAST,
                 OP DESC NULLS LAST) AS rn
    FROM transacao_produto_cdc
),
w AS (SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM ranked WHERE rn = 1)
SELECT t.* FROM transacao_produto_full t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.IdTransacaoProduto = t.IdTransacaoProduto AND w.OP IN ('D', 'U'))
UNION ALL
SELECT w.* FROM transacao_produto_full t JOIN w ON w.IdTransacaoProduto = t.IdTransacaoProduto WHERE w.OP IN ('U')
UNION ALL
SELECT w.* FROM w
WHERE w.OP IN ('I', 'U') AND NOT EXISTS (SELECT 1 FROM transacao_produto_full t WHERE t.IdTransacaoProduto = w.IdTransacaoProduto)
