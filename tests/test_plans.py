"""Physical plans stay JVM-side, avoid cartesian products and limit hot keys early."""

from tidemark.plans import loyalty


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_merge_plan(spark, data_root):
    text = plan(loyalty.apply_cdc_transacao_produto(spark, str(data_root / "sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "WindowGroupLimit" in text
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_scans_prune_columns(spark, data_root):
    df = loyalty.snapshot_key_violations_transacoes(spark, str(data_root / "sf0.01")).select("IdTransacao")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text
    feed = loyalty.project_changes_customers(spark, str(data_root / "sf0.01")).select("IdCustomer")
    scan = feed._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<IdCliente:string>" in scan or "IdCliente:string>" in scan
