import os

from paywatch.__main__ import available, main


def test_every_catalog_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name, fn in available().items():
        assert name in out and fn.__doc__


def test_run_writes_the_result(spark, scratch, data_root):
    out = os.path.join(scratch, "rejects")
    assert main(["run", "ledger_rejects", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["topic", "partition", "offset", "transactionId", "reason"]
