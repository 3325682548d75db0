"""Streams equal their batch jobs, also when stopped and restarted from the checkpoint."""

import os

import pandas as pd
from parcelspark.operators import metrics
from parcelspark.streaming import scorecard


def _drop_files(pdf: pd.DataFrame, folder: str, parts: list[slice], start: int = 0):
    os.makedirs(folder, exist_ok=True)
    for i, sl in enumerate(parts, start=start):
        pdf.iloc[sl].to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


def test_scorecard_stream_restart_equals_batch(spark, sf001, tmp_path):
    pdf = pd.read_parquet(os.path.join(sf001, "shipments.parquet"))
    src, base = str(tmp_path / "in"), str(tmp_path / "state")
    n = len(pdf)
    _drop_files(pdf, src, [slice(0, n // 3), slice(n // 3, 2 * n // 3)])
    q = scorecard.start(spark, src, f"{base}/snap", f"{base}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    _drop_files(pdf, src, [slice(2 * n // 3, n)], start=2)
    for _ in range(2):
        q = scorecard.start(spark, src, f"{base}/snap", f"{base}/ckpt", max_files_per_trigger=1)
        q.awaitTermination()
    got = sorted(scorecard.read_scorecard(spark, f"{base}/snap").collect())
    exp = sorted(metrics.carrier_scorecard(spark.read.parquet(os.path.join(sf001, "shipments.parquet")))
                 .select("carrier", "on_time_pct", "avg_cost", "order_count", "efficiency_score", "rank").collect())
    assert got == exp
