"""The customers behind the shops' loyalty cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalise_identity_text
from ..operators.near_texts import near_texts


def _named(people: DataFrame, key: str, name: str) -> DataFrame:
    """Name and city as one text, without regard to letter case, spaces and the encoding of accents."""
    normal = people.select(key, normalise_identity_text(name).alias("name"), normalise_identity_text("city").alias("city"))
    return normal.where("name != '' AND city != ''").select(key, F.concat_ws(" ", "name", "city").alias("text")).checkpoint()


def loyalty_card_match(loyalty_cards: DataFrame, source_customers: DataFrame) -> DataFrame:
    """Cards and customers whose name and city differ by at most two typing errors, with their number."""
    cards, customers = _named(loyalty_cards, "card_id", "holder_name"), _named(source_customers, "customer_id", "full_name")
    pairs = near_texts(cards, customers)
    return (
        cards.withColumnRenamed("text", "left").join(pairs, "left").join(customers.withColumnRenamed("text", "right"), "right")
        .select("card_id", "customer_id", "distance").distinct()
    )
