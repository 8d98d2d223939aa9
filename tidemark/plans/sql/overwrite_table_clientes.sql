-- The customer table after being replaced by the snapshot.
SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP FROM clientes_full
