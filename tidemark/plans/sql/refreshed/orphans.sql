SELECT 'transacoes' AS "table", IdTransacao AS id, IdCliente AS missing_id
FROM transacoes
WHERE IdCliente IS NOT NULL AND IdCliente NOT IN (SELECT IdCliente FROM clientes WHERE IdCliente IS NOT NULL)
UNION ALL
SELECT 'transacao_produto', IdTransacaoProduto, IdTransacao
FROM transacao_produto
WHERE IdTransacao IS NOT NULL AND IdTransacao NOT IN (SELECT IdTransacao FROM transacoes WHERE IdTransacao IS NOT NULL)
