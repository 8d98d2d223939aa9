-- The transactions model over transacoes_full.
SELECT IdTransacao AS IdTransaction, IdCliente AS IdCustomer, DtCriacao AS DateCreate, QtdePontos AS AmountPoints, DescSistemaOrigem AS SystemOccurredTransaction FROM transacoes_full
