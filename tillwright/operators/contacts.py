"""Parse free-text contact details into a name and a phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import (
    WHITESPACE_PATTERN,
    is_blank,
    normalize_whitespace,
    strip,
)

MIN_NAME_LENGTH = 2
MIN_PHONE_DIGITS = 9
MAX_PHONE_DIGITS = 11
COUNTRY_CODE = "51"
# Labels that shoppers put before their name, followed by a colon.
NAME_LABELS = ("nombre", "name", "client", "cliente")


def with_contact(df: DataFrame, column: str = "raw_input") -> DataFrame:
    """Add a `contact` struct with the normalized `name`, `phone` and a `status` ('ok' or the first failed check).

    The text is parsed as "name, phone" if possible, falling back to a name with a trailing phone number.
    """
    text = F.col("_text")
    digits_after_comma = F.regexp_replace(
        F.split_part(text, F.lit(","), F.lit(2)), r"\P{Nd}", ""
    )
    extracted = df.withColumn("_text", strip(column)).withColumns(
        {
            "_listed": F.substring(digits_after_comma, 1, MAX_PHONE_DIGITS),
            "_trailing": F.regexp_extract(
                text, rf"\p{{Nd}}{{{MIN_PHONE_DIGITS},{MAX_PHONE_DIGITS}}}\z", 0
            ),
        }
    )
    candidates = (
        (F.substring_index(text, ",", 1), F.col("_listed")),
        (F.left(text, F.length(text) - F.length("_trailing")), F.col("_trailing")),
    )
    valid_candidates = (
        F.when(
            (F.length(phone) >= MIN_PHONE_DIGITS) & ~is_blank(name),
            F.array(name, phone),
        )
        for name, phone in candidates
    )
    parsed = extracted.withColumn("_parts", F.coalesce(*valid_candidates))

    raw_name = F.col("_parts")[0]
    digits = F.col("_parts")[1]
    name_without_label = F.regexp_replace(
        raw_name, rf"(?iu)\A({'|'.join(NAME_LABELS)}){WHITESPACE_PATTERN}*:", ""
    )
    national_number = F.when(
        F.length(digits) > MIN_PHONE_DIGITS,
        F.regexp_replace(digits, rf"\A{COUNTRY_CODE}", ""),
    )
    normalized = parsed.withColumns(
        {
            "_name": F.coalesce(
                F.initcap(normalize_whitespace(name_without_label)), F.lit("")
            ),
            "_phone": F.coalesce(national_number, digits, F.lit("")),
        }
    )

    name, phone = F.col("_name"), F.col("_phone")
    status = (
        F.when((name == "") | (phone == ""), "unparsed")
        .when(F.length(name) < MIN_NAME_LENGTH, "name_too_short")
        .when(F.length(phone) < MIN_PHONE_DIGITS, "phone_too_short")
        .otherwise("ok")
    )
    contact = F.struct(name.alias("name"), phone.alias("phone"), status.alias("status"))
    return normalized.select(*df.columns, contact.alias("contact"))
