"""Synthetic shopper commands and a sequential reference model of the expected session state."""

import json
import random
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

OPENING_TIME = datetime(2025, 11, 2, 9)

# Synthetic contact strings mapped to the expected (name, phone), or None if invalid.
CONTACTS = {
    "ana ruiz, 000111222": ("Ana Ruiz", "000111222"),
    "LUIS PAZ 51000333444": ("Luis Paz", "000333444"),
    "sin número": None,
}
# Synthetic messages mapped to whether they are classified as a confirmation.
MESSAGES = {"OK": True, "necesito otra talla": True, "hola": False}


def make_hit(
    item_id: int | None,
    price: str | None,
    stock: int | None,
    name: str | None = "Casco",
) -> dict:
    return {
        "item_id": item_id,
        "name": name,
        "price": price and Decimal(price),
        "stock": stock,
        "size": "M",
    }


def make_command(
    command_id: int,
    tool: str | None,
    session_id: int = 1,
    minute: int | None = None,
    **arguments
) -> dict:
    ts = OPENING_TIME + timedelta(minutes=command_id if minute is None else minute)
    hits = arguments.pop("hits", None)
    return {
        "command_id": command_id,
        "session_id": session_id,
        "ts": ts,
        "received_at": ts,
        "tool": tool,
        "arguments": json.dumps(arguments),
        "hits": hits,
    }


def random_command_log(seed: int, size: int) -> list[dict]:
    """Generate random commands in arrival order.

    Includes late, duplicate, same-timestamp and malformed commands. About half belong to a single session.
    """
    rng = random.Random(seed)
    log = []
    for command_id in range(size):
        hits = [
            make_hit(
                rng.choice([1, 2, 3, 7, 8, None]),
                rng.choice(["9.99", "20.5", None]),
                rng.choice([0, 2, 9, None]),
            )
            for _ in range(rng.randrange(5))
        ]
        tool, arguments = rng.choices(
            [
                (
                    "search_products",
                    {"query": "casco", "hits": rng.choice([hits, hits, hits, None])},
                ),
                (
                    "add_to_cart",
                    {
                        "product_id": rng.choice([1, 2, 3, 7, 0, None]),
                        "quantity": rng.randint(-1, 4),
                    },
                ),
                ("collect_customer_data", {"raw_input": rng.choice(list(CONTACTS))}),
                ("user_message", {"text": rng.choice(list(MESSAGES))}),
                ("confirm_order", {}),
                ("reset", {}),
                ("assistant_message", {"text": "ok"}),
                ("apply_coupon", {}),
            ],
            weights=[20, 40, 10, 15, 8, 2, 3, 2],
        )[0]
        row = make_command(
            command_id,
            tool,
            rng.choice([1, rng.randint(2, 12)]),
            rng.randrange(size),
            **arguments
        )
        row["received_at"] += timedelta(
            minutes=rng.choice([0, 0, 0, 0, rng.randrange(size // 2)])
        )
        if rng.random() < 0.03:
            row["arguments"] = row["arguments"][:-1]
        log += [row] * rng.choice([1] * 9 + [3])
    return sorted(log, key=lambda row: row["received_at"])


@dataclass
class ReferenceSession:
    epoch: int = 0
    hits: list[dict] = field(default_factory=list)
    cart: dict[int, list] = field(default_factory=dict)
    customer: tuple[str, str] | None = None
    waiting: bool = False
    order_id: str | None = None

    @property
    def total(self) -> Decimal:
        return sum(
            (price * quantity for price, quantity in self.cart.values()), Decimal(0)
        )

    def add(self, product_id: int | None, quantity: int = 1) -> str:
        hit_lookup = dict(enumerate(self.hits, start=1)) | {
            hit["item_id"]: hit for hit in reversed(self.hits)
        }
        selected_hit = hit_lookup.get(product_id)
        if not selected_hit or selected_hit["item_id"] is None:
            return "error"
        is_new = selected_hit["item_id"] not in self.cart
        if is_new and quantity > (selected_hit["stock"] or 0):
            return "insufficient_stock"
        self.cart.setdefault(selected_hit["item_id"], [selected_hit["price"] or 0, 0])[
            1
        ] += quantity
        return "success" if is_new else "updated"
