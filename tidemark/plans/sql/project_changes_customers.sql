-- The customers model over every feed row, change metadata kept.
SELECT IdCliente AS IdCustomer, FlEmail AS HasEmail, FlTwitch AS UsesTwitch, FlYoutube AS UsesYoutube, FlBlueSky AS UsesBlueSky, Flinstagram AS HasInstagram, QtdePontos AS AmountPoints, DtCriacao AS DateCreate, DtAtualizacao AS DateUpdate, _change_type, _commit_version, _commit_timestamp FROM clientes_feed
