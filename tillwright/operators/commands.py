"""Parse the shopper command log (tool calls and messages with JSON arguments) into typed columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.json_values import (
    allow_duplicate_json_keys,
    parse_wrapped_json,
    unwrap_json_object,
    is_json_null,
    cast_json_value,
)
from tillwright.functions.text import words
from tillwright.operators.ranking import top_per_group
from tillwright.operators.sequences import (
    apply_ordered_steps,
    with_running_aggregates,
    total,
)

SEARCH = "search_products"
ADD = "add_to_cart"
CONTACT = "collect_customer_data"
CONFIRM = "confirm_order"
RESET = "reset"
USER_MESSAGE = "user_message"
ASSISTANT_MESSAGE = "assistant_message"
LOOKUP = "lookup_order"
TOOLS = (SEARCH, ADD, CONTACT, CONFIRM, RESET, USER_MESSAGE, ASSISTANT_MESSAGE, LOOKUP)

# Argument name -> (data type, default as a SQL expression, tools that use it).
ARGUMENTS = {
    "query": ("string", "null", [SEARCH]),
    "top_k": ("int", "5", [SEARCH]),
    "product_id": ("bigint", "null", [ADD]),
    "quantity": ("int", "1", [ADD]),
    "raw_input": ("string", "''", [CONTACT]),
    "text": ("string", "null", [USER_MESSAGE, ASSISTANT_MESSAGE]),
    "order_id": ("string", "null", [LOOKUP]),
}

# Keywords that indicate a shopper is confirming an order.
CONFIRMATION_WORDS = (
    "sí",
    "si",
    "confirmo",
    "ok",
    "dale",
    "yes",
    "afirmativo",
    "correcto",
)

SESSION_ORDER = ("ts", "command_id")


def parse_commands(log: DataFrame) -> DataFrame:
    """Add `status` and one column per argument, populated only for 'ok' commands that use it. Supports streaming."""
    # A tool uses at most one argument of each type, so decode three values per row rather than seven.
    typed_values = {}
    is_malformed = F.isnull("_members")
    for data_type in ("string", "int", "bigint"):
        when_clauses = (
            f"when '{tool}' then '{name}'"
            for name, (arg_type, _, tools) in ARGUMENTS.items()
            for tool in tools
            if arg_type == data_type
        )
        raw_value = F.expr(f"_members[case tool {' '.join(when_clauses)} end]")
        typed_values[f"_{data_type}"] = cast_json_value(raw_value, data_type)
        is_malformed |= F.isnull(f"_{data_type}") & ~is_json_null(raw_value)
    known_tool_status = F.when(is_malformed, "bad_arguments").otherwise("ok")
    argument_columns = {
        name: F.expr(
            f"if(status = 'ok' and tool in ({', '.join(map(repr, tools))}), nvl(_{arg_type}, {default}), null)"
        )
        for name, (arg_type, default, tools) in ARGUMENTS.items()
    }
    return (
        allow_duplicate_json_keys(log)
        .withColumn("_members", parse_wrapped_json("arguments"))
        .withColumn("_members", unwrap_json_object("_members"))
        .withColumns(typed_values)
        .withColumn(
            "status",
            F.when(F.col("tool").isin(*TOOLS), known_tool_status).otherwise(
                "unknown_tool"
            ),
        )
        .withColumns(argument_columns)
        .drop("_members", *typed_values)
    )


def get_valid_commands(log: DataFrame, *tools: str) -> DataFrame:
    """Return the valid, parsed commands for the given tools, deduplicated by `command_id`."""
    parsed = parse_commands(log.filter(F.col("tool").isin(*tools)))
    return parsed.dropDuplicates(["command_id"]).filter(F.col("status") == "ok")


def command_columns(log: DataFrame) -> DataFrame:
    """Parse and deduplicate all commands and add `epoch`, the running count of resets in the session."""

    def with_epoch(commands: DataFrame) -> DataFrame:
        return with_running_aggregates(
            commands,
            ["session_id"],
            SESSION_ORDER,
            epoch=total(f"int(tool = '{RESET}' and status = 'ok')"),
        )

    raw_commands = log.select("command_id", "session_id", "ts", "tool", "arguments")
    parsed = apply_ordered_steps(
        raw_commands,
        "session_id",
        SESSION_ORDER,
        [parse_commands, with_epoch],
        drop_copies=True,
    )
    return parsed.select(
        "command_id",
        "session_id",
        "ts",
        F.col("epoch").cast("int"),
        "tool",
        "status",
        *ARGUMENTS,
    )


def is_confirmation(text: Column | str, whole_word: bool = False) -> Column:
    """Check for a confirmation keyword. Unless `whole_word` is set, substrings match too ("si" in "necesito")."""
    has_keyword = F.lower(text).rlike("|".join(CONFIRMATION_WORDS))
    if whole_word:
        has_keyword &= F.arrays_overlap(words(text), F.lit(list(CONFIRMATION_WORDS)))
    return F.coalesce(has_keyword, F.lit(False))


def flag_confirmations(log: DataFrame) -> DataFrame:
    """Flag shopper messages that confirm an order, by both substring and whole-word match."""
    # Compute the flags before deduplicating to keep the message text out of the shuffle.
    flagged = parse_commands(log.filter(F.col("tool") == USER_MESSAGE)).select(
        "command_id",
        "session_id",
        is_confirmation("text").alias("is_confirmation"),
        is_confirmation("text", whole_word=True).alias("whole_word"),
        (F.col("status") == "ok").alias("ok"),
    )
    return flagged.dropDuplicates(["command_id"]).filter("ok").drop("ok")


def recent_history(log: DataFrame, max_messages: int = 20) -> DataFrame:
    """Return each session's latest messages since its last reset, numbered oldest first.

    Only a reset among the session's last `max_messages` messages and resets can truncate the
    history, so older rows don't need to be shuffled to the session's task.
    """
    commands = get_valid_commands(log, USER_MESSAGE, ASSISTANT_MESSAGE, RESET)
    latest = top_per_group(
        commands,
        ["session_id"],
        [F.desc(name) for name in SESSION_ORDER],
        max_messages,
        "age",
    )
    session_window = Window.partitionBy("session_id")
    age = F.col("age")
    cutoff_age = F.coalesce(
        F.min(F.when(F.col("tool") == RESET, age)).over(session_window),
        F.max(age).over(session_window) + 1,
    )
    role = (
        F.when(F.col("tool") == USER_MESSAGE, "user")
        .otherwise("assistant")
        .alias("role")
    )
    history = latest.select(
        "session_id",
        (cutoff_age - age).alias("position"),
        "command_id",
        "ts",
        role,
        "text",
    )
    return history.filter(F.col("position") >= 1)
