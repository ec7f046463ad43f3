"""Queries over the shopper command log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import commands, sessions
from tillwright.operators.contacts import with_contact
from tillwright.operators.orders import extract_chat_order_lines
from tillwright.operators.sessions import (
    filter_cart_commands,
    filter_order_commands,
    replay,
)
from tillwright.plans.product_search import with_live_hits
from tillwright.queries import CHAT_LINK_BASE, SELLER_CONTACT, open_tables, search
from tillwright.sources.scratch import create_scratch_folder
from tillwright.streaming.commands import CommandLandingTable


def command_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated commands with their typed arguments, status and epoch."""
    return commands.command_columns(_load_command_log(spark, data_dir))


def contact_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and validate the name and phone number in each contact submitted by a shopper."""
    contacts = with_contact(
        commands.get_valid_commands(
            _load_command_log(spark, data_dir), commands.CONTACT
        )
    )
    return contacts.select("command_id", "session_id", "contact.*")


def confirmation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the shopper messages that are classified as confirmations."""
    return commands.flag_confirmations(_load_command_log(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 messages of each conversation."""
    return commands.recent_history(_load_command_log(spark, data_dir))


def _load_command_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["chat_commands"]
