-- transacoes_full key groups that are NULL or hold several rows.
WITH per_row AS (
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP, COUNT(*) AS n FROM transacoes_full GROUP BY ALL
)
SELECT IdTransacao, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY IdTransacao
HAVING IdTransacao IS NULL OR SUM(n) > 1
