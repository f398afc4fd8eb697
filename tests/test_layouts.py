"""CSV files with drifting headers as one table; files and values are made up."""

from tillcraft.plans.loads import load_transaction_files
from tillcraft.sources.layouts import read_mixed_layouts


def test_drifting_headers(spark, tmp_path):
    files = {
        "a/one.csv": 'Order ID,Sold At,Extra\n1," 2019-1-1",x\n2,"",y\n',
        "a/two.csv": 'Order ID,Sold At,Extra\n3,,"a, ""b"""\n',
        "b/three.csv": "soldat,order_id\nyesterday,4\nnever,x5\n",
        "c/four.csv": "orderid\n6\n",
        "c/five.csv": "Sold_At,Note\n7,order_id\n",
        "c/six.csv": "order_id,OrderID\n8,9\n",
        "c/seven.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    rows, refused = read_mixed_layouts(spark, str(tmp_path), {"order_id": "bigint"}, {"sold_at": "string"})
    assert sorted((tuple(r) for r in rows.collect()), key=str) == sorted(
        [(1, " 2019-1-1"), (2, ""), (3, None), (4, "yesterday"), (None, "never"), (6, None)], key=str)
    assert sorted((r.file.split("/")[-1], r.missing_column) for r in refused.collect()) == [
        ("five.csv", "order_id"), ("six.csv", "order_id")]


def test_refused_files_are_reported(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text(
        "src_file,src_line,Order ID,ProductID,customer_id,Quantity Ordered\n" + "h.csv,1,5,6,7,2\n" * 2)
    (tmp_path / "in" / "bad.csv").write_text("src_file,src_line,order_id,customer_id\nh.csv,2,5,7\n")
    lines = load_transaction_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [tuple(r) for r in lines.collect()] == [("h.csv", 1, 5, None, 6, 7, 2)]
    refused = spark.read.parquet(str(tmp_path / "out" / "refused_files")).collect()
    assert sorted(r.missing_column for r in refused) == ["product_id", "quantity_ordered"]
