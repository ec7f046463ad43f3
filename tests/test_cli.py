from datetime import datetime
from decimal import Decimal

from tests.shoppers import make_command, make_hit
from tests.support import values, write_file, write_tables
from tillwright.cli import main


def test_end_to_end_refresh_search_and_order_audit(spark, tmp_path):
    helmet = {
        "product_code": "H",
        "product_name": "dome",
        "subcategory_id": 1,
        "list_price": Decimal(30),
    }
    # Synthetic shopper session.
    commands = [
        make_command(1, "search_products", hits=[make_hit(1, "30", 5)]),
        make_command(2, "add_to_cart", product_id=1),
        make_command(3, "collect_customer_data", raw_input="ana ruiz, 000111222"),
        make_command(4, "confirm_order"),
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        product=[
            {"product_id": 8, "color": "Blue", **helmet},
            {"product_id": 9, "color": "Red", **helmet},
        ],
        product_subcategory=[(1, 1, "Helmets")],
        product_category=[(1, "Accessories")],
        order_writes=[
            {"write_id": 1, "order_id": "ORD-1", "created_at": datetime(2025, 1, 1)}
        ],
    )
    write_file(tmp_path / "inbox" / "first.parquet", "chat_commands", commands)
    published_dir = f"{tmp_path}/search"
    store_arg = f"--store={tmp_path}/orders"

    def run_report(*args: str):
        main(["--save", f"{tmp_path}/{args[0]}", *args])
        return spark.read.parquet(f"{tmp_path}/{args[0]}")

    main(
        [
            "refresh",
            "--tables",
            input_dir,
            "--output",
            published_dir,
            "--as-of",
            "2025-11-01",
        ]
    )
    search_df = run_report(
        "find", "--published", published_dir, "--top-k", "1", "casco rojo"
    )
    assert values(search_df, "color", "price_text") == [("Red", "$30.00")]

    main(["load-orders", store_arg, "--writes", f"{input_dir}/order_writes.parquet"])
    stream_args = [
        f"--inbox={tmp_path}/inbox",
        f"--checkpoint={tmp_path}/checkpoint",
        "--seller-contact=0",
    ]
    main(["stream-orders", store_arg, *stream_args])
    assert values(
        run_report("order-stats", store_arg, "--today", "2025-11-02"), "*"
    ) == [(2, 1, 30, 15)]
    assert values(
        run_report("show-orders", store_arg, " 1 ", "2"), "command_id", "source"
    ) == [(1, "flat"), (2, "missing")]
    audit_df = run_report("audit", store_arg, "--published", published_dir)
    actual = values(audit_df, "product_count", "missing_count", "order_id", "name")
    assert actual == [(2, 0, "ORD-20251102090400-1-4", "Casco")]


def test_report_is_printed_without_truncation(spark, tmp_path, capsys):
    writes = [
        {"write_id": i, "order_id": f"ORD-{i:02}", "customer_name": "n" * 99}
        for i in range(30)
    ]
    main(
        [
            "query",
            "order_listing",
            "--tables",
            write_tables(tmp_path, order_writes=writes),
        ]
    )
    header, *rows = capsys.readouterr().out.splitlines()
    assert (
        header.startswith("order_id\tposition")
        and len(rows) == 30
        and all("n" * 99 in row for row in rows)
    )
