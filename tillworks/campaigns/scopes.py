"""Match fact rows to campaigns by scope: a city, channel and category, each of which may be the wildcard ``All``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tillworks.operators.frames import expand_filter_combinations

SCOPE = ["city", "channel", "category"]


def with_scope(facts: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Enrich facts with city, channel, category, base price and unit cost, dropping unknown stores and products.

    Location always comes from the store dimension because customer-entered cities are unreliable.
    """
    facts_with_location = facts.join(
        stores.select("store_id", "city", "channel"), "store_id"
    )
    return facts_with_location.join(
        products.select("product_id", "category", "base_price_aed", "unit_cost_aed"),
        "product_id",
    )


def with_scope_if_known(
    facts: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Left-join city, channel and category onto all facts.

    ``known`` flags rows whose store and product both matched. Only those rows are eligible for campaigns.
    """
    return (
        facts.join(
            stores.select("store_id", "city", "channel", lit(True).alias("_store")),
            "store_id",
            "left",
        )
        .join(
            products.select("product_id", "category", lit(True).alias("_product")),
            "product_id",
            "left",
        )
        .withColumn("known", isnotnull("_store") & isnotnull("_product"))
        .drop("_store", "_product")
    )


def match_campaigns(
    campaigns: DataFrame, facts: DataFrame, date_col: str | None = None
) -> DataFrame:
    """Return one row per fact and campaign that match on scope, and on date range if ``date_col`` is given.

    The campaign's discount is added as ``points``. Each fact is expanded to the eight scopes that could match it,
    which allows a hash join; a wildcard join condition would compare every fact with every campaign.
    """
    join_keys = {name: f"_scope_{name}" for name in SCOPE}
    keyed_facts = facts.withColumns({key: col(name) for name, key in join_keys.items()})
    keyed_campaigns = campaigns.withColumnsRenamed(
        {**join_keys, "discount_pct": "points"}
    )
    matched = (
        expand_filter_combinations(keyed_facts, list(join_keys.values()))
        .join(keyed_campaigns, list(join_keys.values()))
        .drop(*join_keys.values())
    )
    return (
        matched
        if date_col is None
        else matched.filter(col(date_col).between(col("start_date"), col("end_date")))
    )
