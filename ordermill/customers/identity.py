"""Customer entity resolution using shared addresses and fuzzy name matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    length,
    lit,
    log2,
    max_by,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ordermill.functions.spelling import (
    address_key,
    district_key,
    name_key,
    tokenize_name,
    typo_variants,
)
from ordermill.operators.components import with_component
from ordermill.operators.skew import Lookup, with_group_totals
from ordermill.schema import GUEST_NAME
from ordermill.session import map_concurrently, run_concurrently
from ordermill.sources.storage import materialize

# Minimum evidence, in bits, required to match two name keys that differ by one typo. Each shared letter adds
# evidence. Anagrams get a bonus, because different names rarely consist of exactly the same letters.
TYPO_EVIDENCE_BITS = 10
_BITS_PER_LETTER, _BITS_FOR_SAME_LETTERS = 2, 4

# Match a name across addresses if the expected number of name collisions in the area is below this threshold.
MAX_EXPECTED_NAME_COLLISIONS = 0.02
# Smoothing term: assume this many extra people live outside a district, even if that district dominates the data.
_BACKGROUND_POPULATION = 1_000


def build_identity_groups(orders: DataFrame) -> DataFrame:
    """Group customer names into connected components linked by shared shipping addresses.

    Each name at a shared address is linked only to the lexicographically smallest name there, so the
    edge count is linear rather than quadratic. Guest orders and orders without a name are excluded.
    """
    named_orders = orders.filter(~col("customer_name").isin("", GUEST_NAME))
    records = materialize(_aggregate_customer_records(named_orders), "name-addresses")
    nodes = records.groupBy(col("customer_name").alias("node")).agg(
        F.sum("orders").alias("orders"), F.min("first_order_id").alias("first_order_id")
    )
    grouped = with_group_totals(
        materialize(
            with_component(nodes, _build_address_edges(records)), "name-groups"
        ),
        ["component"],
        F.min("first_order_id").alias("group_id"),
        count("*").alias("group_names"),
        F.sum("orders").alias("group_orders"),
    )
    return grouped.select(
        col("node").alias("customer_name"), "group_id", "group_names", "group_orders"
    )


def match_people(orders: DataFrame) -> DataFrame:
    """Resolve each raw name and address pair to a person.

    Matching ignores case, spacing, punctuation, accents, script and Unicode form. Equal names match at the same
    street address, and also within a postal district or globally if the name is rare enough to make a collision
    unlikely. Names at the same address that differ by one typo match unless the similarity is likely coincidental.
    ``person_id`` is the person's lowest order ID and ``person_name`` is the spelling on their record with the most
    orders; both are null for guest orders and orders without a name.
    """
    tokens = col("words")
    address = col("shipping_address")
    match_keys = {
        "name": array_join(tokens, ""),
        "given": get(tokens, 0),
        "family": try_element_at(tokens, lit(-1)),
        "place": address_key(address),
        "district": district_key(address),
    }
    keyed = (
        _aggregate_customer_records(orders)
        .withColumn("words", tokenize_name(col("customer_name")))
        .withColumns(match_keys)
    )
    records = materialize(
        keyed.withColumn("node", concat_ws("@", "name", "place")).drop("words"),
        "spellings",
    )
    is_anonymous = col("name").isNull() | col("name").isin(
        "", name_key(lit(GUEST_NAME))
    )
    named = records.filter(~is_anonymous)
    typo_edges, rare_name_edges = run_concurrently(
        orders.sparkSession,
        lambda: _build_typo_edges(named),
        lambda: _build_rare_name_edges(named),
    )

    name_priority = struct("orders", bitwise_not("first_order_id"))
    people = with_group_totals(
        with_component(named, typo_edges.unionByName(rare_name_edges)),
        ["component"],
        F.min("first_order_id").alias("person_id"),
        max_by("customer_name", name_priority).alias("person_name"),
        F.sum("orders").alias("person_orders"),
    )
    all_records = people.unionByName(
        records.filter(is_anonymous), allowMissingColumns=True
    )
    return all_records.select(
        "customer_name",
        "shipping_address",
        "orders",
        "person_id",
        "person_name",
        "person_orders",
    )


def _aggregate_customer_records(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_name", "shipping_address").agg(
        count("*").alias("orders"), F.min("order_id").alias("first_order_id")
    )


def _build_address_edges(records: DataFrame) -> DataFrame:
    """Build edges from each name at a shared address to the lexicographically smallest name at that address."""
    records_with_address = records.filter(col("shipping_address") != "")
    addresses = records_with_address.groupBy("shipping_address").agg(
        F.min("customer_name").alias("b"), count("*").alias("names")
    )
    min_name_lookup = Lookup(
        addresses.filter(col("names") > 1).drop("names"), ["shipping_address"]
    )
    return min_name_lookup.join(records_with_address).select(
        col("customer_name").alias("a"), "b"
    )


def _build_typo_edges(records: DataFrame) -> DataFrame:
    """Build edges from each name to the most frequent name one typo away at the same address, given enough evidence.

    Evidence increases when one spelling is much rarer than the other and decreases with the number of names at
    the address. Typo variants act as blocking keys, which avoids pairwise comparison. Only keys that are one
    letter apart can share a variant, so window partitions stay bounded even at addresses with many names.
    """
    records_with_address = records.filter(isnotnull("place"))
    names = records_with_address.groupBy(
        "node", "name", xxhash64("place").alias("site")
    ).agg(F.sum("orders").alias("orders"))
    shared_addresses = Lookup(
        names.groupBy("site").agg(count("*").alias("crowd")).filter("crowd > 1"),
        ["site"],
    )
    variants = shared_addresses.join(names).withColumn(
        "variant", explode(typo_variants(col("name")))
    )
    most_frequent = F.max(struct("orders", "name", "node")).over(
        Window.partitionBy("variant", "site")
    )
    is_anagram = sort_array(split("name", "")) == sort_array(split("other.name", ""))
    evidence_bits = (
        _BITS_PER_LETTER * length("variant")
        + _BITS_FOR_SAME_LETTERS * is_anagram.cast("int")
        + log2(col("other.orders") / col("orders") / col("crowd"))
    )
    candidates = variants.withColumn("other", most_frequent).filter(
        col("name") != col("other.name")
    )
    return candidates.filter(evidence_bits >= TYPO_EVIDENCE_BITS).select(
        col("node").alias("a"), col("other.node").alias("b")
    )


def _build_rare_name_edges(records: DataFrame) -> DataFrame:
    """Build edges from each record to a node for its name in the widest area where a name collision is unlikely.

    Name frequency is estimated by treating given and family names as independent. A missing district is
    imputed when the name occurs in exactly one district.
    """
    people = materialize(
        records.select("name", "given", "family", "district").distinct(), "residents"
    )
    population = people.count()

    def build_count_lookup(column: str) -> Lookup:
        return Lookup(
            people.groupBy(column).agg(count("*").alias(f"with_{column}")), [column]
        )

    only_district = when(
        F.min("district") == F.max("district"), F.min("district")
    ).alias("only_district")
    enriched = with_group_totals(
        records.select("node", *people.columns), ["name"], only_district
    )
    enriched = enriched.withColumn("district", coalesce("district", "only_district"))
    for lookup in map_concurrently(
        records.sparkSession, build_count_lookup, ("given", "family", "district")
    ):
        enriched = lookup.join(enriched)

    global_collisions = col("with_given") / max(population, 1) * col("with_family")
    district_collisions = (
        global_collisions * col("with_district") / (population + _BACKGROUND_POPULATION)
    )
    area = when(global_collisions < MAX_EXPECTED_NAME_COLLISIONS, "anywhere").when(
        district_collisions < MAX_EXPECTED_NAME_COLLISIONS, col("district")
    )
    return enriched.select(
        col("node").alias("a"), concat("name", lit(" in "), area).alias("b")
    ).dropna()
