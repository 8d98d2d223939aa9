-- The product_transaction model over transacao_produto_full.
SELECT IdTransacaoProduto AS IdProductTransaction, IdTransacao AS IdTransaction, IdProduto AS IdProduct, QtdeProduto AS AmountProduct, VlProduto AS ValueProduct FROM transacao_produto_full
