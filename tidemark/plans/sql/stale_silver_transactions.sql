-- transactions silver rows that differ from the model over final bronze when the whole
-- month of bronze feed is applied to silver as one batch with the default clauses.
WITH RECURSIVE
batch AS (
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP, DENSE_RANK() OVER (ORDER BY CAST(landed_at AS DATE)) AS n
    FROM transacoes_cdc
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY n, IdTransacao ORDER BY DtCriacao DESC NULLS LAST, CASE OP WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, IdTransacao DESC NULLS LAST, IdCliente DESC NULLS LAST, DtCriacao DESC NULLS LAST, QtdePontos DESC NULLS LAST, DescSistemaOrigem DESC NULLS LAST, OP DESC NULLS LAST) AS rn
    FROM batch
),
w AS (SELECT * EXCLUDE (rn), CASE WHEN OP IN ('D', 'U', 'I') THEN OP END AS act FROM ranked WHERE rn = 1),
last_run AS (SELECT MAX(n) AS n FROM w),
touched AS (SELECT DISTINCT IdTransacao FROM w WHERE IdTransacao IS NOT NULL),
stored AS (
    SELECT IdTransacao, COUNT(*) AS m FROM transacoes_full
    WHERE IdTransacao IN (SELECT IdTransacao FROM touched) GROUP BY IdTransacao
),
state AS (
    SELECT t.IdTransacao AS key, 0 AS n, COALESCE(s.m, 0) AS m, TRUE AS original, CAST(NULL AS VARCHAR) AS IdTransacao, CAST(NULL AS VARCHAR) AS IdCliente, CAST(NULL AS TIMESTAMP) AS DtCriacao, CAST(NULL AS INTEGER) AS QtdePontos, CAST(NULL AS VARCHAR) AS DescSistemaOrigem, CAST(NULL AS VARCHAR) AS OP
    FROM touched t LEFT JOIN stored s ON s.IdTransacao = t.IdTransacao
    UNION ALL
    SELECT st.key, st.n + 1,
           CASE WHEN w.act = 'D' THEN 0 WHEN w.act IN ('U', 'I') THEN GREATEST(st.m, 1) ELSE st.m END,
           CASE WHEN (w.act = 'D' AND st.m > 0) OR w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN FALSE
                ELSE st.original END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.IdTransacao ELSE st.IdTransacao END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.IdCliente ELSE st.IdCliente END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.DtCriacao ELSE st.DtCriacao END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.QtdePontos ELSE st.QtdePontos END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.DescSistemaOrigem ELSE st.DescSistemaOrigem END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.OP ELSE st.OP END
    FROM state st LEFT JOIN w ON w.IdTransacao = st.key AND w.n = st.n + 1
    WHERE st.n < (SELECT n FROM last_run)
),
steps AS (
    SELECT w.*, COALESCE(st.m, 0) AS m_before, COALESCE(st.original, TRUE) AS original_before,
           st.DtCriacao AS current_order
    FROM w LEFT JOIN state st ON st.key = w.IdTransacao AND st.n = w.n - 1
),
final AS (SELECT * FROM state WHERE n = (SELECT n FROM last_run)),
bronze AS (
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM transacoes_full WHERE IdTransacao IS NULL OR IdTransacao NOT IN (SELECT IdTransacao FROM touched)
    UNION ALL
    SELECT f.IdTransacao, f.IdCliente, f.DtCriacao, f.QtdePontos, f.DescSistemaOrigem, f.OP FROM transacoes_full f JOIN final s ON s.key = f.IdTransacao WHERE s.original
    UNION ALL
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM (SELECT *, UNNEST(RANGE(m)) AS copy FROM final WHERE NOT original AND m > 0)
    UNION ALL
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM w WHERE IdTransacao IS NULL AND act IN ('U', 'I')
),
feed_kind AS (
    SELECT *, CASE WHEN act = 'D' AND m_before > 0 THEN 'delete'
                   WHEN act = 'U' AND m_before > 0 THEN 'update_postimage'
                   WHEN act IN ('U', 'I') AND m_before = 0 THEN 'insert' END AS change
    FROM steps
),
net AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY IdTransacao ORDER BY n DESC) AS rn
        FROM feed_kind WHERE change IS NOT NULL
    ) WHERE rn = 1
),
snap AS (SELECT IdTransacao, COUNT(*) AS m0 FROM transacoes_full WHERE IdTransacao IS NOT NULL GROUP BY IdTransacao),
silver AS (
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM transacoes_full t
    WHERE t.IdTransacao IS NULL OR NOT EXISTS (
        SELECT 1 FROM net WHERE net.IdTransacao = t.IdTransacao AND net.change IN ('delete', 'update_postimage'))
    UNION ALL
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM (
        SELECT net.*, UNNEST(RANGE(GREATEST(COALESCE(snap.m0, 0), 1))) AS copy
        FROM net LEFT JOIN snap ON snap.IdTransacao = net.IdTransacao
        WHERE net.IdTransacao IS NOT NULL AND net.change = 'update_postimage')
    UNION ALL
    SELECT IdTransacao, IdCliente, DtCriacao, QtdePontos, DescSistemaOrigem, OP FROM net
    WHERE net.change = 'insert' AND (net.IdTransacao IS NULL OR net.IdTransacao NOT IN (SELECT IdTransacao FROM snap))
),
silver_model AS (SELECT IdTransacao AS IdTransaction, IdCliente AS IdCustomer, DtCriacao AS DateCreate, QtdePontos AS AmountPoints, DescSistemaOrigem AS SystemOccurredTransaction FROM silver),
bronze_model AS (SELECT IdTransacao AS IdTransaction, IdCliente AS IdCustomer, DtCriacao AS DateCreate, QtdePontos AS AmountPoints, DescSistemaOrigem AS SystemOccurredTransaction FROM bronze)
SELECT IdTransaction, IdCustomer, DateCreate, AmountPoints, SystemOccurredTransaction, 'silver_only' AS side FROM (SELECT * FROM silver_model EXCEPT ALL SELECT * FROM bronze_model)
UNION ALL
SELECT IdTransaction, IdCustomer, DateCreate, AmountPoints, SystemOccurredTransaction, 'model_only' AS side FROM (SELECT * FROM bronze_model EXCEPT ALL SELECT * FROM silver_model)
