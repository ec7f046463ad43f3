from tillwright.llm.__main__ import main


def test_cli_writes_one_report_row_per_document(spark, tiny_tables, tmp_path):
    main(
        ["shard_assignment", "--tables", tiny_tables, "--output", f"{tmp_path}/report"]
    )
    report_df, docs_df = (
        spark.read.parquet(path)
        for path in (f"{tmp_path}/report", f"{tiny_tables}/documents.parquet")
    )
    assert report_df.count() == docs_df.count()
