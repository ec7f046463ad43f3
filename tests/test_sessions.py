"""Tests for commands, contacts and carts. All names, phone numbers and messages are synthetic."""

import pytest

from tests.shoppers import make_command, make_hit, random_command_log
from tests.support import assert_matches_sql, create_df, values, write_tables
from tillwright.cli import QUERIES
from tillwright.operators import commands, sessions
from tillwright.operators.contacts import with_contact
from tillwright.sources.scratch import materialize

CONTACT_CASES = [
    ("ana ruiz, 000111222", "Ana Ruiz", "000111222", "ok"),
    ("\tana ruiz\xa0000111222 \n", "Ana Ruiz", "000111222", "ok"),
    ("CLIENTE : ana o'neil-paz, tel: 000 111 222", "Ana O'neil-paz", "000111222", "ok"),
    ("ANA  RUIZ, +51 000 111 222 anexo 9", "Ana Ruiz", "000111222", "ok"),
    ("ana ruiz +51000111222", "Ana Ruiz +", "000111222", "ok"),
    ("ana 7700011122233", "Ana 77", "00011122233", "ok"),
    ("ruiz, ana, 000111222", "Ruiz, Ana,", "000111222", "ok"),
    ("ana, 510001112", "Ana", "510001112", "ok"),
    ("ana, ０００１１１２２２", "Ana", "０００１１１２２２", "ok"),
    ("ana, 5100011122", "Ana", "00011122", "phone_too_short"),
    ("a, 000111222", "A", "000111222", "name_too_short"),
    ("ana ruiz 000 111 222", "", "", "unparsed"),
    ("000111222", "", "", "unparsed"),
    ("nombre:, 000111222", "", "000111222", "unparsed"),
    ("", "", "", "unparsed"),
]


def test_contacts_are_parsed_normalized_and_validated(spark):
    input_df = create_df(
        spark, "raw_input string", [case[:1] for case in CONTACT_CASES]
    )
    assert values(with_contact(input_df), "raw_input", "contact.*") == sorted(
        CONTACT_CASES
    )


def test_validates_only_arguments_used_by_each_tool(spark):
    tool_calls = [
        ("add_to_cart", '{"quantity": null, "top_k": "x"}'),
        ("add_to_cart", '{"product_id": 1, "quantity": 2.0}'),
        ("add_to_cart", '{"product_id": 1, "quantity": 2147483648}'),
        ("search_products", '{"query": 7}'),
        ("search_products", '{"query": "a\\u00f1o", "quantity": 3}'),
        ("collect_customer_data", "{}"),
        ("reset", None),
        ("RESET", "{}"),
        (None, "{}"),
    ]
    command_log = [
        make_command(i, tool) | {"arguments": arguments}
        for i, (tool, arguments) in enumerate(tool_calls)
    ]
    parsed_df = commands.command_columns(create_df(spark, "chat_commands", command_log))
    assert values(
        parsed_df,
        "command_id",
        "epoch",
        "status",
        "query",
        "top_k",
        "product_id",
        "quantity",
        "raw_input",
    ) == [
        (0, 0, "ok", None, None, None, 1, None),
        (1, 0, "bad_arguments", None, None, None, None, None),
        (2, 0, "bad_arguments", None, None, None, None, None),
        (3, 0, "bad_arguments", None, None, None, None, None),
        (4, 0, "ok", "año", 5, None, None, None),
        (5, 0, "ok", None, None, None, None, ""),
        (6, 0, "bad_arguments", None, None, None, None, None),
        (7, 0, "unknown_tool", None, None, None, None, None),
        (8, 0, "unknown_tool", None, None, None, None, None),
    ]


def test_whole_word_matching_prevents_false_order_confirmation(spark):
    command_log = [
        make_command(1, "search_products", hits=[make_hit(7, "5", 1)]),
        make_command(2, "add_to_cart", product_id=7),
        make_command(3, "collect_customer_data", raw_input="ana ruiz, 000111222"),
        make_command(4, "user_message", text="necesito pensarlo"),
    ]
    counts = [
        sessions.build_chat_order_lines(
            create_df(spark, "chat_commands", command_log), strict
        ).count()
        for strict in (False, True)
    ]
    assert counts == [1, 0]


@pytest.mark.parametrize("name", ["recent_history"])
def test_reports_match_reference_sql_on_random_command_log(spark, tmp_path, name):
    input_dir = write_tables(
        tmp_path, chat_commands=random_command_log(seed=2, size=800)
    )
    assert_matches_sql(QUERIES[name](spark, input_dir), name, input_dir)
