-- The transacoes bronze table after loading the snapshot as it is.
SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM transacoes_full
