"""Tests for shopper reports against hand-computed expected values. All sessions are synthetic."""

from datetime import date

import pytest

from tests.shoppers import make_command, make_hit
from tests.support import values, write_tables
from tillwright.queries import shopping

NEXT_DAY_MINUTES = 15 * 60


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    hits = [make_hit(7, "10", 3), make_hit(8, "2.5", 9, None)]
    command_log = [
        make_command(1, "search_products", query=" Casco  ROJO", hits=hits),
        make_command(2, "add_to_cart", product_id=7, quantity=4),
        make_command(3, "add_to_cart", product_id=2),
        make_command(4, "add_to_cart", product_id=7, quantity=3),
        make_command(5, "collect_customer_data", raw_input="ana ruiz, 000111222"),
        make_command(6, "confirm_order"),
        make_command(7, "confirm_order", minute=NEXT_DAY_MINUTES),
        make_command(8, "reset", minute=NEXT_DAY_MINUTES),
        make_command(9, "search_products", minute=NEXT_DAY_MINUTES, hits=[]),
        make_command(10, "search_products", 2, query="casco rojo", hits=hits),
        make_command(11, "add_to_cart", 2, product_id=8, quantity=2),
        make_command(12, "add_to_cart", 2, product_id=8, quantity=-3),
        make_command(13, "add_to_cart", 2, product_id=99),
        make_command(14, "collect_customer_data", 2, raw_input="sin número"),
        make_command(15, "reset", 2),
        make_command(16, "lookup_order", 3, order_id="1"),
    ]
    store_rows = [{"item_id": 7, "stock": 3}, {"item_id": 8, "stock": 2}]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        chat_commands=command_log + command_log[2:6],
        product_store=store_rows,
    )


def test_confirmation_flags_report_substring_and_whole_word_matches(spark, tmp_path):
    expected_flags = {
        "¡SÍ!": (True, True),
        "necesito": (True, False),
        "no confirmo": (True, True),
        "ok2": (True, False),
    }
    expected_flags |= {
        "ok_": (True, True),
        "dalé": (False, False),
        None: (False, False),
    }
    command_log = [
        make_command(i, "user_message", text=text)
        for i, text in enumerate(expected_flags)
    ]
    command_log += [
        command_log[0],
        make_command(20, "assistant_message", text="ok"),
        make_command(21, "user_message", text=5),
    ]
    rows = values(
        shopping.confirmation_flags(
            spark, write_tables(tmp_path, chat_commands=command_log)
        ),
        "*",
    )
    assert [row[2:] for row in rows] == list(expected_flags.values())


def test_recent_history_returns_last_20_messages_since_reset(spark, tmp_path):
    command_log = [
        make_command(i, "user_message", minute=0, text=f"m{i}") for i in range(21)
    ]
    command_log += [
        make_command(30, "user_message", 2, text="gone"),
        make_command(31, "reset", 2),
        make_command(29, "assistant_message", 2, 40),
    ]
    history_df = shopping.recent_history(
        spark, write_tables(tmp_path, chat_commands=command_log + command_log[-1:])
    )
    expected = [
        *((1, i, "user", f"m{i}") for i in range(1, 21)),
        (2, 1, "assistant", None),
    ]
    assert values(history_df, "session_id", "position", "role", "text") == expected
