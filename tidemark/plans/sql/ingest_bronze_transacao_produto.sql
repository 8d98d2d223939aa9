-- transacao_produto bronze after the daily job: the snapshot, then one merge per landing date in date order.
-- Keys merge independently, so each touched key's state is stepped run by run:
-- how many rows it holds, whether they are still the snapshot's, and their content.
WITH RECURSIVE
batch AS (
    SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP, DENSE_RANK() OVER (ORDER BY CAST(landed_at AS DATE)) AS n
    FROM transacao_produto_cdc
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY n, IdTransacaoProduto
        ORDER BY VlProduto DESC NULLS LAST,
                 CASE OP WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
                 IdTransacaoProduto DESC NULLS LAST,
                 IdTransacao DESC NULLS LAST,
                 IdProduto DESC NULLS LAST,
                 QtdeProduto DESC NULLS LAST,
                 VlProduto DESC NULLS LAST,
                 OP DESC NULLS LAST) AS rn
    FROM batch
),
w AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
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
           CASE WHEN w.OP = 'D' THEN 0 WHEN w.OP IN ('U', 'I') THEN GREATEST(st.m, 1) ELSE st.m END,
           CASE WHEN (w.OP = 'D' AND st.m > 0) OR w.OP = 'U' OR (w.OP = 'I' AND st.m = 0) THEN FALSE
                ELSE st.original END,
           CASE WHEN w.OP = 'U' OR (w.OP = 'I' AND st.m = 0) THEN w.IdTransacaoProduto ELSE st.IdTransacaoProduto END,
           CASE WHEN w.OP = 'U' OR (w.OP = 'I' AND st.m = 0) THEN w.IdTransacao ELSE st.IdTransacao END,
           CASE WHEN w.OP = 'U' OR (w.OP = 'I' AND st.m = 0) THEN w.IdProduto ELSE st.IdProduto END,
           CASE WHEN w.OP = 'U' OR (w.OP = 'I' AND st.m = 0) THEN w.QtdeProduto ELSE st.QtdeProduto END,
           CASE WHEN w.OP = 'U' OR (w.OP = 'I' AND st.m = 0) THEN w.VlProduto ELSE st.VlProduto END,
           CASE WHEN w.OP = 'U' OR (w.OP = 'I' AND st.m = 0) THEN w.OP ELSE st.OP END
    FROM state st LEFT JOIN w ON w.IdTransacaoProduto = st.key AND w.n = st.n + 1
    WHERE st.n < (SELECT n FROM last_run)
),
final AS (SELECT * FROM state WHERE n = (SELECT n FROM last_run))
SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM transacao_produto_full
WHERE IdTransacaoProduto IS NULL OR IdTransacaoProduto NOT IN (SELECT IdTransacaoProduto FROM touched)
UNION ALL
SELECT f.IdTransacaoProduto, f.IdTransacao, f.IdProduto, f.QtdeProduto, f.VlProduto, f.OP FROM transacao_produto_full f JOIN final s ON s.key = f.IdTransacaoProduto WHERE s.original
UNION ALL
SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM (SELECT *, UNNEST(RANGE(m)) AS copy FROM final WHERE NOT original AND m > 0)
UNION ALL
SELECT IdTransacaoProduto, IdTransacao, IdProduto, QtdeProduto, VlProduto, OP FROM w WHERE IdTransacaoProduto IS NULL AND OP IN ('I', 'U')
