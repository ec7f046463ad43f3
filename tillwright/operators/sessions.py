"""Replay shopper sessions: searches, carts, contacts and confirmations.

The rules resemble a state machine, but each piece of state is a running aggregate over the
session's commands. A replay is therefore a chain of window steps. Ordinary sessions need one
shuffle, and a session too long for one task is split into slices.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numbers import AMOUNT_TYPE
from tillwright.functions.sql import with_sql
from tillwright.functions.text import NOT_AVAILABLE, normalize_whitespace
from tillwright.functions.times import ISO_SECONDS_LENGTH
from tillwright.operators import commands
from tillwright.operators.commands import SESSION_ORDER, parse_commands, is_confirmation
from tillwright.operators.contacts import with_contact
from tillwright.operators.orders import ORDER_PREFIX
from tillwright.operators.sequences import (
    Step,
    first_non_null,
    apply_ordered_steps,
    last_non_null,
    with_running_aggregates,
    total,
)
from tillwright.sources.schemas import HIT_STRUCT

CURRENCY = "PEN"
NEW_ORDER_STATUS = "pending_payment"

# `ticket` is the order id to assign if a confirmation succeeds.
# `resets` above 1 and `held_hit` allow a session's history to be compacted into a few events.
EVENT_FIELDS = {
    "session_id": "bigint",
    "ts": "timestamp_ntz",
    "command_id": "bigint",
    "action": "string",
    "resets": "int",
    "hits": f"array<{HIT_STRUCT}>",
    "requested_id": "bigint",
    "quantity": "bigint",
    "held_hit": HIT_STRUCT,
    "contact": "struct<name: string, phone: string, collected_at: timestamp_ntz>",
    "ticket": "string",
}

_IS_CONFIRMATION_SQL = "action in ('confirm', 'assent')"
_SESSION_KEYS = ["session_id"]
_CART_KEYS = ["session_id", "epoch"]
_LINE_KEYS = ["session_id", "epoch", "item_id"]


def session_events(
    log: DataFrame, whole_word: bool = False, with_term: bool = False
) -> DataFrame:
    """Parse commands into input events for the replay steps. `with_term` adds each search's normalized `term`."""
    parsed_df = with_contact(parse_commands(log)).withColumn(
        "agrees", is_confirmation("text", whole_word)
    )
    if with_term:
        is_search = (F.col("tool") == commands.SEARCH) & (F.col("status") == "ok")
        parsed_df = parsed_df.withColumn(
            "term",
            F.when(
                is_search, normalize_whitespace(F.lower(F.coalesce("query", F.lit(""))))
            ),
        )
    action_sql = f"""
        case
            when status != 'ok' then 'invalid'
            when tool = '{commands.SEARCH}' then 'search'
            when tool = '{commands.ADD}' then 'add'
            when tool = '{commands.CONTACT}' then if(contact.status = 'ok', 'contact', 'bad_contact')
            when tool = '{commands.CONFIRM}' then 'confirm'
            when tool = '{commands.USER_MESSAGE}' and agrees then 'assent'
            when tool = '{commands.LOOKUP}' then 'lookup'
            when tool = '{commands.RESET}' then 'reset'
            else 'message'
        end"""
    time_digits_sql = f"translate(left(string(ts), {ISO_SECONDS_LENGTH}), '- :', '')"
    events_df = with_sql(
        with_sql(parsed_df, action=action_sql),
        resets="int(action = 'reset')",
        hits="if(action = 'search', hits, null)",
        requested_id="product_id",
        quantity="bigint(quantity)",
        held_hit=f"cast(null as {HIT_STRUCT})",
        contact="if(action = 'contact', struct(contact.name, contact.phone, ts as collected_at), null)",
        ticket=f"if({_IS_CONFIRMATION_SQL}, concat('{ORDER_PREFIX}', {time_digits_sql}, '-', session_id, '-', command_id), null)",
    )
    argument_columns_to_drop = commands.ARGUMENTS.keys() - EVENT_FIELDS.keys()
    return events_df.drop(
        "received_at",
        "tool",
        "arguments",
        "status",
        "agrees",
        *argument_columns_to_drop,
    )


def filter_cart_commands(log: DataFrame) -> DataFrame:
    """Keep only the commands that can affect a cart."""
    return log.filter(F.col("tool").isin(commands.SEARCH, commands.ADD, commands.RESET))


def filter_order_commands(log: DataFrame) -> DataFrame:
    """Keep only the commands that can affect an order."""
    return log.filter(~F.col("tool").isin(commands.ASSISTANT_MESSAGE, commands.LOOKUP))


def is_action(*actions: str) -> Column:
    return F.col("action").isin(*actions)


def replay(
    log: DataFrame,
    steps: Sequence[Step],
    whole_word: bool = False,
    with_term: bool = False,
) -> DataFrame:
    """Apply `steps` to each session's deduplicated commands, in order.

    Commands are parsed after the shuffle, once partitions are balanced and duplicates are removed.
    """
    return replay_events(
        log,
        [partial(session_events, whole_word=whole_word, with_term=with_term), *steps],
    )


def replay_events(
    events_df: DataFrame, steps: Sequence[Step], hot_keys: Sequence[int] | None = None
) -> DataFrame:
    return apply_ordered_steps(
        events_df, "session_id", SESSION_ORDER, steps, drop_copies=True, hot=hot_keys
    )


def resolve_hits(events_df: DataFrame) -> DataFrame:
    """Add the `epoch`, the latest `search_id`, and each add event's `hit`, matched by item id or else by rank."""
    search_results_sql = "if(action in ('search', 'reset'), struct(if(action = 'search', command_id, null) as id, hits), null)"
    rank_sql = "int(nvl(id_rank, if(requested_id between 1 and array_size(shown.hits), requested_id, null)))"
    hit_sql = f"""
        struct(
            hit.item_id, nvl(hit.name, '{NOT_AVAILABLE}') as name,
            nvl(hit.price, 0) as price, nvl(hit.stock, 0) as stock,
            nvl(hit.color, '{NOT_AVAILABLE}') as color, nvl(hit.size, '{NOT_AVAILABLE}') as size
        )"""
    return (
        with_running_aggregates(
            events_df,
            _SESSION_KEYS,
            SESSION_ORDER,
            epoch=total("resets"),
            shown=last_non_null(search_results_sql),
        )
        .transform(
            with_sql,
            id_rank="nullif(array_position(shown.hits.item_id, requested_id), 0)",
        )
        .transform(
            with_sql, hit=f"nvl(held_hit, try_element_at(shown.hits, {rank_sql}))"
        )
        .transform(
            with_sql,
            epoch="int(epoch)",
            search_id="shown.id",
            got_hits="nvl(array_size(hits), 0) > 0",
            matched_by="nvl2(hit.item_id, nvl2(id_rank, 'id', 'rank'), 'unresolved')",
            hit_rank=f"nvl2(hit.item_id, {rank_sql}, null)",
            item_id="hit.item_id",
            hit=f"nvl2(hit.item_id, {hit_sql}, null)",
        )
        .drop("shown", "id_rank")
    )


def forget_hits(resolved_df: DataFrame) -> DataFrame:
    """Drop the hit lists once add events are resolved, as they account for most of the row size."""
    return resolved_df.drop("hits", "held_hit")


def open_lines(resolved_df: DataFrame) -> DataFrame:
    """Assign each add event its cart `line`, or null if the add is rejected.

    An item's first add with sufficient stock creates the line and fixes its price. Later adds skip the stock check.
    """
    in_stock_sql = "quantity <= hit.stock"
    lines_df = with_running_aggregates(
        resolved_df,
        _LINE_KEYS,
        SESSION_ORDER,
        line=first_non_null(f"if({in_stock_sql}, hit, null)"),
        covers=total(f"int({in_stock_sql})"),
    )
    add_status_sql = f"""
        case
            when action != 'add' then null
            when item_id is null then 'error'
            when line is null then 'insufficient_stock'
            when {in_stock_sql} and covers = 1 then 'success'
            else 'updated'
        end"""
    return with_sql(lines_df, add_status=add_status_sql).drop("covers")


def track_carts(lines_df: DataFrame) -> DataFrame:
    """Add the cart size, cart total, `customer` and `waiting` flag after each event, and evaluate confirmations.

    A valid contact sets `waiting`, which allows a message to confirm the order. Only an order clears it.
    Once both a contact and a cart line exist, the next confirmation always succeeds. A session with
    a contact is therefore waiting unless a confirmation came after both.
    """
    cart_state_df = with_running_aggregates(
        lines_df,
        _CART_KEYS,
        SESSION_ORDER,
        cart_lines=total("int(add_status = 'success')"),
        cart_total=total(f"cast(line.price * quantity as {AMOUNT_TYPE})"),
        customer=last_non_null("contact"),
        contact_at=last_non_null(
            "if(action = 'contact', struct(ts, command_id), null)"
        ),
        filled_at=first_non_null(
            "if(add_status = 'success', struct(ts, command_id), null)"
        ),
        asked_at=last_non_null(
            f"if({_IS_CONFIRMATION_SQL}, struct(ts, command_id), null)",
            including_own=False,
        ),
    )
    was_waiting_sql = "customer is not null and (asked_at > contact_at and asked_at > filled_at) is not true"
    attempt_status_sql = f"""
        case
            when not (action = 'confirm' or (action = 'assent' and {was_waiting_sql})) then null
            when cart_lines = 0 then 'empty_cart'
            when customer is null then 'no_contact'
            else 'success'
        end"""
    return with_sql(
        with_sql(cart_state_df, attempt_status=attempt_status_sql),
        cart_lines="int(cart_lines)",
        cart_total=f"cast(cart_total as {AMOUNT_TYPE})",
        order_id="if(attempt_status = 'success', ticket, null)",
        waiting=f"{was_waiting_sql} and attempt_status is distinct from 'success'",
    ).drop("contact_at", "filled_at", "asked_at")


def track_lines(carts_df: DataFrame) -> DataFrame:
    """Add the `line_no` and cumulative `line_quantity` to each accepted add event."""
    line_state_df = with_running_aggregates(
        carts_df,
        _LINE_KEYS,
        SESSION_ORDER,
        line_no=first_non_null("if(add_status = 'success', cart_lines, null)"),
        line_quantity=total("nvl2(line, quantity, null)"),
    )
    return with_sql(line_state_df, line_quantity="nvl2(line, line_quantity, null)")


def keep_order_parts(carts_df: DataFrame) -> DataFrame:
    return carts_df.filter("line is not null or order_id is not null")


def snapshot_orders(parts: DataFrame) -> DataFrame:
    """Explode each order into one row per cart line, with the line's state at order time as `ordered`.

    The order rows are interleaved with each line's add events and forward-filled. Joining orders
    to their earlier adds instead would be quadratic in the session length.
    """
    exploded_df = with_sql(
        parts,
        line_no="explode(nvl2(order_id, sequence(1, cart_lines), array(line_no)))",
    )
    line_state_sql = "struct(line.item_id, line.name, line.color, line.size, line.price, line_quantity as quantity)"
    snapshots_df = with_running_aggregates(
        exploded_df,
        [*_CART_KEYS, "line_no"],
        SESSION_ORDER,
        ordered=last_non_null(f"nvl2(line, {line_state_sql}, null)"),
    )
    return snapshots_df.filter("order_id is not null")


HIT_STEPS = (resolve_hits, forget_hits)
ADD_STEPS = (*HIT_STEPS, open_lines)
CART_STEPS = (*ADD_STEPS, track_carts)
LINE_STEPS = (*CART_STEPS, track_lines)
ORDER_STEPS = (*CART_STEPS, keep_order_parts, track_lines, snapshot_orders)


def explode_order_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Flatten the output of `snapshot_orders`, returning one row per order line."""
    return snapshots_df.select(
        "order_id",
        "line_no",
        "session_id",
        F.col("ts").alias("created_at"),
        F.col("customer.name").alias("customer_name"),
        F.col("customer.phone").alias("customer_phone"),
        "ordered.*",
        (F.col("ordered.price") * F.col("ordered.quantity"))
        .cast(AMOUNT_TYPE)
        .alias("subtotal"),
        F.col("cart_lines").alias("total_items"),
        F.col("cart_total").alias("total_amount"),
        F.lit(CURRENCY).alias("currency"),
        F.lit(NEW_ORDER_STATUS).alias("status"),
        "customer.collected_at",
    )


def build_chat_order_lines(log: DataFrame, whole_word: bool = False) -> DataFrame:
    """Return the lines of every confirmed order. Ordering doesn't clear the cart, so it can be ordered again."""
    return explode_order_snapshots(
        replay(filter_order_commands(log), ORDER_STEPS, whole_word)
    )
