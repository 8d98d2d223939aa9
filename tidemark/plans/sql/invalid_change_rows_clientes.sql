-- clientes_cdc rows with a NULL key or an operation other than exactly I, U or D.
SELECT *, CASE WHEN IdCliente IS NULL THEN 'null_key' ELSE 'bad_op' END AS reason
FROM clientes_cdc
WHERE IdCliente IS NULL OR OP IS NULL OR OP NOT IN ('I', 'U', 'D')
