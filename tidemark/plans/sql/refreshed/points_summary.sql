SELECT
  c.IdCliente AS IdCustomer,
  c.QtdePontos AS AmountPoints,
  (SELECT count(*) FROM transacoes t WHERE t.IdCliente = c.IdCliente) AS Transactions,
  (SELECT coalesce(sum(t.QtdePontos), 0) FROM transacoes t WHERE t.IdCliente = c.IdCliente AND t.QtdePontos > 0) AS PointsEarned,
  (SELECT coalesce(sum(t.QtdePontos), 0) FROM transacoes t WHERE t.IdCliente = c.IdCliente AND t.QtdePontos < 0) AS PointsSpent,
  (SELECT max(t.DtCriacao) FROM transacoes t WHERE t.IdCliente = c.IdCliente) AS LastTransaction,
  (
    SELECT count(*)
    FROM transacao_produto p
    WHERE EXISTS (SELECT 1 FROM transacoes t WHERE t.IdCliente = c.IdCliente AND t.IdTransacao = p.IdTransacao)
  ) AS ProductLines
FROM clientes c
