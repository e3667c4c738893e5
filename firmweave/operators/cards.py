"""Parse company cards from fetched directory pages and build the tables derived from them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from firmweave.functions import markup
from firmweave.functions.dates import utc_day
from firmweave.functions.text import normalized_key
from firmweave.operators.skew import repartition_if_small
from firmweave.session import register_module_by_value

USABLE_PAGE = "coalesce(http_status < 400 AND html IS NOT NULL, false)"
MIN_NAME_RATIO = 0.5

# Maps each field to its label in the directory, lower-cased and without the colon.
FIELD_LABELS = {
    "ice": "ice",
    "registre_du_commerce": "registre du commerce",
    "identifiant_fiscal": "identifiant fiscal",
    "creation_date": "date de création",
    "status": "état",
}

CARD_FIELDS = ["name", "legal_form_and_capital", "activity", *FIELD_LABELS, "address"]

_LABEL = "lower(replace(item.label, ':', ''))"


def _page_cards(html: str = "html", wanted_name: str = "string(NULL)") -> Column:
    """Parse a page into an array of cards, given SQL expressions for its HTML and a search name."""
    register_module_by_value(markup)
    spark_type = DataType.fromDDL(markup.CARDS_TYPE)
    arrow_type = to_arrow_type(spark_type)

    def parse_pages(pages: pa.Array, names: pa.Array) -> pa.Array:
        cards = list(
            map(markup.CardParser().read, pages.to_pylist(), names.to_pylist())
        )
        return pa.array(cards, arrow_type)

    # Marked nondeterministic so the optimiser does not inline it in later filters and parse twice.
    parse_udf = F.arrow_udf(parse_pages, spark_type).asNondeterministic()
    return parse_udf(F.expr(html), F.expr(wanted_name))


def _card_fields() -> list[str]:
    """Build SQL expressions for the fields of ``card``, using the last item if several match."""

    def last_item_expr(condition: str) -> str:
        return f"try_element_at(filter(card.items, item -> {condition}), -1)"

    labelled_fields = [
        last_item_expr(f"item.value IS NOT NULL AND {_LABEL} = '{label}'")
        + f".value AS {field}"
        for field, label in FIELD_LABELS.items()
    ]
    address = last_item_expr(
        "item.list_side = 'right' AND item.label IS NULL AND item.item_text != ''"
    )
    header_fields = ["card.name", "card.legal_form_and_capital", "card.activity"]
    return [*header_fields, *labelled_fields, f"{address}.item_text AS address"]


def _explode_cards(pages: DataFrame, *columns: str) -> DataFrame:
    cards = F.posexplode(_page_cards()).alias("position", "card")
    exploded = repartition_if_small(pages.where(USABLE_PAGE)).select(
        "page_id", *columns, cards
    )
    return exploded.withColumn("card_no", F.col("position") + 1)


def card_items(pages: DataFrame) -> DataFrame:
    """Return one row per list item of each card, including items with unknown labels."""
    return (
        _explode_cards(pages)
        .withColumn("item", F.explode("card.items"))
        .selectExpr(
            "page_id",
            "card_no",
            "item.list_side",
            "item.item_no",
            f"{_LABEL} AS label",
            "item.value",
            "item.item_text",
        )
    )


def company_cards(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return one typed record per card. Missing fields are null; blank fields are empty strings."""
    cards = _explode_cards(pages, *page_columns)
    return cards.selectExpr("page_id", *page_columns, "card_no", *_card_fields())


def select_best_cards(pages: DataFrame) -> DataFrame:
    """Return each usable page with the fields of its best card, or nulls if it has no cards.

    Name searches use the card with the highest Ratcliff-Obershelp ``ratio`` if it reaches
    ``MIN_NAME_RATIO``. Otherwise the first card is used. Selection is per row, without a shuffle.
    """
    page_columns = [column for column in pages.columns if column != "html"]
    cards = _page_cards(wanted_name="if(search_type = 'name', search_text, NULL)")
    scored = "transform(cards, (c, i) -> struct(c.ratio AS ratio, c.name AS name, -i AS earliness))"
    closest = f"array_max(filter({scored}, c -> c.ratio >= {MIN_NAME_RATIO}D))"
    card_no = "if(size(cards) > 0, coalesce(1 - closest.earliness, 1), NULL)"
    return (
        repartition_if_small(pages.where(USABLE_PAGE))
        .select(*page_columns, cards.alias("cards"))
        .selectExpr("*", f"{closest} AS closest")
        .selectExpr("*", f"{card_no} AS card_no")
        .selectExpr("*", "element_at(cards, card_no) AS card")
        .selectExpr(*page_columns, "card_no", "closest.ratio", *_card_fields())
    )


def closest_name_cards(pages: DataFrame) -> DataFrame:
    """Return the best card for each name search that returned any cards."""
    best_cards = select_best_cards(pages.where("search_type = 'name'")).where(
        "card_no IS NOT NULL"
    )
    return best_cards.select("page_id", "search_text", "card_no", "name", "ratio")


def directory_companies(pages: DataFrame) -> DataFrame:
    """Return the latest card per ICE, with its occurrence count and first and last seen times."""
    fields = [field for field in CARD_FIELDS if field != "ice"]
    return (
        company_cards(pages, "fetched_at")
        .withColumn("ice_key", normalized_key("ice"))
        .where("ice_key IS NOT NULL")
        .groupBy("ice_key")
        .agg(
            F.max_by(F.struct(fields), F.expr("(fetched_at, page_id, -card_no)")).alias(
                "newest"
            ),
            F.count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .select("ice_key", "newest.*", "sightings", "first_seen", "last_seen")
    )


def page_health(pages: DataFrame) -> DataFrame:
    """Compute fetch and parse metrics per day and search type.

    Failed requests indicate outages; cards with missing fields indicate a markup change.
    """
    cards = _page_cards(html=f"if({USABLE_PAGE}, html, '')")
    exploded = (
        repartition_if_small(pages)
        .select(
            utc_day("fetched_at").alias("fetch_day"),
            "search_type",
            F.expr(f"{USABLE_PAGE} AS usable"),
            F.posexplode_outer(cards).alias("position", "card"),
        )
        .selectExpr("*", *_card_fields())
    )
    conditions = {
        "requests": "coalesce(position, 0) = 0",
        "failed": "NOT usable",
        "empty_pages": "usable AND position IS NULL",
        "pages_with_cards": "position = 0",
        "cards": "position >= 0",
        "cards_without_name": "position >= 0 AND coalesce(name, '') = ''",
        "cards_without_ice": "position >= 0 AND coalesce(ice, '') = ''",
    }
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return exploded.groupBy("fetch_day", "search_type").agg(*counts)
