-- clientes_full key groups that are NULL or hold several rows.
WITH per_row AS (
    SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP, COUNT(*) AS n FROM clientes_full GROUP BY ALL
)
SELECT IdCliente, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY IdCliente
HAVING IdCliente IS NULL OR SUM(n) > 1
