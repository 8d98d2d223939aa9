-- product_transaction silver rows that differ from the model over final bronze when the whole
-- month of bronze feed is applied to silver as one batch with the default clauses.
WITH RECURSIVE
batch AS (
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP, DENSE_RANK() OVER (ORDER BY CAST(landed_at AS DATE)) AS n
    FROM transacao_produto_cdc
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY n, IdTransacaoProduto ORDER BY VlProduto DESC NULLS LAST, CASE OP WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC, IdTransacaoProduto DESC NULLS LAST, IdTransacao DESC NULLS LAST, IdProduto DESC NULLS LAST, QtdeProduto DESC NULLS LAST, VlProduto DESC NULLS LAST, OP DESC NULLS LAST) AS rn
    FROM batch
),
w AS (SELECT * EXCLUDE (rn), CASE WHEN OP IN ('D', 'U', 'I') THEN OP END AS act FROM ranked WHERE rn = 1),
last_run AS (SELECT MAX(n) AS n FROM w),
touched AS (SELECT DISTINCT IdTransacaoProduto FROM w WHERE IdTransacaoProduto IS NOT NULL),
stored AS (
    SELECT IdTransacaoProduto, COUNT(*) AS m FROM transacao_produto_full
    WHERE IdTransacaoProduto IN (SELECT IdTransacaoProduto FROM touched) GROUP BY IdTransacaoProduto
),
state AS (
    SELECT t.IdTransacaoProduto AS key, 0 AS n, COALESCE(s.m, 0) AS m, TRUE AS original, CAST(NULL AS VARCHAR) AS IdTransacaoProduto, CAST(NULL AS VARCHAR) AS IdTransacao, CAST(NULL AS INTEGER) AS IdProduto, CAST(NULL AS INTEGER) AS QtdeProduto, CAST(NULL AS INTEGER) AS VlProduto, CAST(NULL AS VARCHAR) AS OP
    FROM touched t LEFT JOIN stored s ON s.IdTransacaoProduto = t.IdTransacaoProduto
    UNION ALL
    SELECT st.key, st.n + 1,
           CASE WHEN w.act = 'D' THEN 0 WHEN w.act IN ('U', 'I') THEN GREATEST(st.m, 1) ELSE st.m END,
           CASE WHEN (w.act = 'D' AND st.m > 0) OR w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN FALSE
                ELSE st.original END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.IdTransacaoProduto ELSE st.IdTransacaoProduto END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.IdTransacao ELSE st.IdTransacao END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.IdProduto ELSE st.IdProduto END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.QtdeProduto ELSE st.QtdeProduto END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.VlProduto ELSE st.VlProduto END,
           CASE WHEN w.act = 'U' OR (w.act = 'I' AND st.m = 0) THEN w.OP ELSE st.OP END
    FROM state st LEFT JOIN w ON w.IdTransacaoProduto = st.key AND w.n = st.n + 1
    WHERE st.n < (SELECT n FROM last_run)
),
steps AS (
    SELECT w.*, COALESCE(st.m, 0) AS m_before, COALESCE(st.original, TRUE) AS original_before,
           st.VlProduto AS current_order
    FROM w LEFT JOIN state st ON st.key = w.IdTransacaoProduto AND st.n = w.n - 1
),
final AS (SELECT * FROM state WHERE n = (SELECT n FROM last_run)),
bronze AS (
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM transacao_produto_full WHERE IdTransacaoProduto IS NULL OR IdTransacaoProduto NOT IN (SELECT IdTransacaoProduto FROM touched)
    UNION ALL
    SELECT f.IdTransacaoProduto, f.IdTransacao, f.IdProduto, f.QtdeProduto, f.VlProduto, f.OP FROM transacao_produto_full f JOIN final s ON s.key = f.IdTransacaoProduto WHERE s.original
    UNION ALL
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM (SELECT *, UNNEST(RANGE(m)) AS copy FROM final WHERE NOT original AND m > 0)
    UNION ALL
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM w WHERE IdTransacaoProduto IS NULL AND act IN ('U', 'I')
),
feed_kind AS (
    SELECT *, CASE WHEN act = 'D' AND m_before > 0 THEN 'delete'
                   WHEN act = 'U' AND m_before > 0 THEN 'update_postimage'
                   WHEN act IN ('U', 'I') AND m_before = 0 THEN 'insert' END AS change
    FROM steps
),
net AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY IdTransacaoProduto ORDER BY n DESC) AS rn
        FROM feed_kind WHERE change IS NOT NULL
    ) WHERE rn = 1
),
snap AS (SELECT IdTransacaoProduto, COUNT(*) AS m0 FROM transacao_produto_full WHERE IdTransacaoProduto IS NOT NULL GROUP BY IdTransacaoProduto),
silver AS (
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM transacao_produto_full t
    WHERE t.IdTransacaoProduto IS NULL OR NOT EXISTS (
        SELECT 1 FROM net WHERE net.IdTransacaoProduto = t.IdTransacaoProduto AND net.change IN ('delete', 'update_postimage'))
    UNION ALL
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM (
        SELECT net.*, UNNEST(RANGE(GREATEST(COALESCE(snap.m0, 0), 1))) AS copy
        FROM net LEFT JOIN snap ON snap.IdTransacaoProduto = net.IdTransacaoProduto
        WHERE net.IdTransacaoProduto IS NOT NULL AND net.change = 'update_postimage')
    UNION ALL
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM net
    WHERE net.change = 'insert' AND (net.IdTransacaoProduto IS NULL OR net.IdTransacaoProduto NOT IN (SELECT IdTransacaoProduto FROM snap))
),
silver_model AS (SELECT IdTransacaoProduto AS IdProductTransaction, IdTransacao AS IdTransaction, IdProduto AS IdProduct, QtdeProduto AS AmountProduct, VlProduto AS ValueProduct FROM silver),
bronze_model AS (SELECT IdTransacaoProduto AS IdProductTransaction, IdTransacao AS IdTransaction, IdProduto AS IdProduct, QtdeProduto AS AmountProduct, VlProduto AS ValueProduct FROM bronze)
SELECT IdProductTransaction, IdTransaction, IdProduct, AmountProduct, ValueProduct, 'silver_only' AS side FROM (SELECT * FROM silver_model EXCEPT ALL SELECT * FROM bronze_model)
UNION ALL
SELECT IdProductTransaction, IdTransaction, IdProduct, AmountProduct, ValueProduct, 'model_only' AS side FROM (SELECT * FROM bronze_model EXCEPT ALL SELECT * FROM silver_model)
