-- transacao_produto_full key groups that are NULL or hold several rows.
WITH per_row AS (
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP, COUNT(*) AS n FROM transacao_produto_full GROUP BY ALL
)
SELECT IdTransacaoProduto, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY IdTransacaoProduto
HAVING IdTransacaoProduto IS NULL OR SUM(n) > 1
