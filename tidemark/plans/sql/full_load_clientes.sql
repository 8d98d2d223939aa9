-- The clientes bronze table after loading the snapshot as it is.
SELECT IdCliente, FlEmail, FlTwitch, FlYouTube, FlBlueSky, FlInstagram, QtdePontos, DtCriacao, DtAtualizacao, OP FROM clientes_full
