-- The transacao_produto bronze table after loading the snapshot as it is.
SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM transacao_produto_full
