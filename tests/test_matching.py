"""Tests for customer entity resolution. All names, addresses and typos are synthetic."""

import unicodedata
from collections import Counter
from math import comb
from random import Random

from ordermill.customers.identity import match_people
from ordermill.customers.queries import customer_record_matching
from ordermill.sources.tables import SOURCE_ORDERS
from tests.support import make_dataframe, order, records, collect_tuples

HOME = "3/14 Elm Row Oakby, QE 2701"
WORK = "1/9 Mill Way Oakby, QE 2701"


def test_matches_name_variants_but_not_household_members_or_similar_names_in_other_districts(
    spark,
):
    variants_by_person = {
        1: [
            ("Renée Halvorsen", HOME),
            ("Renée Halvorsen", HOME),
            ("RENEE  HALVORSEN ", WORK),
            ("Ренее Халворсен", ""),
            ("Renee Halvrsen", f"Rear door {HOME}"),
            ("Renee Halvorsne", WORK.lower()),
        ],
        7: [("Oskar Halvorsen", HOME)],
        8: [("Renee Halvorson", "5/5 Far Road Elsewhere, JB 1000")],
        9: [("Jan Lee", HOME)],
        10: [("Jon Lee", HOME)],
        11: [("Customer 000011", HOME)],
        12: [("Customer 000012", HOME)],
        None: [
            ("Guest Checkout", HOME),
            ("guest  checkout", WORK),
            ("", HOME),
            ("🌿", HOME),
        ],
    }
    expected = [
        (person_id, *variant)
        for person_id, variants in variants_by_person.items()
        for variant in variants
    ]
    orders = [
        order(order_id, customer_name=name, shipping_address=address)
        for order_id, (_, name, address) in enumerate(expected, 1)
    ]
    matched_df = match_people(make_dataframe(spark, orders))
    assert set(
        collect_tuples(matched_df, "person_id", "customer_name", "shipping_address")
    ) == set(expected)
    assert set(
        collect_tuples(
            matched_df.filter("person_id = 1"), "person_name", "person_orders"
        )
    ) == {("Renée Halvorsen", 6)}


def test_matches_likely_typos_in_short_names_but_not_same_name_in_other_districts(
    spark,
):
    distant_address = "5/5 Far Road Elsewhere, JB 1000"
    expected = [
        (1, "John Smith", HOME),
        (1, "Jonh Smith", HOME),
        (3, "John Smith", distant_address),
        (4, "Al Wu", WORK),
    ]
    expected += [
        (5, "Al Xu", WORK),
        (6, "Tim Ot", distant_address),
        *[(6, "Tim Ott", distant_address)] * 8,
    ]
    orders = [
        order(order_id, customer_name=name, shipping_address=address)
        for order_id, (_, name, address) in enumerate(expected, 1)
    ]
    matched_df = match_people(make_dataframe(spark, orders))
    assert set(
        collect_tuples(matched_df, "person_id", "customer_name", "shipping_address")
    ) == set(expected)


def test_pairwise_precision_and_recall_with_heavily_shared_address(spark):
    rng = Random(11)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(3)
        ).title()

    def generate_name_variant(name: str) -> str:
        pos = rng.randrange(1, len(name) - 1)
        accented = unicodedata.normalize(
            rng.choice(("NFC", "NFD")), name.replace("e", "é")
        )
        typos = (
            name[:pos] + name[pos + 1 :],
            name[:pos] + "x" + name[pos:],
            name[:pos] + "x" + name[pos + 1 :],
        )
        return rng.choice((name.upper(), f" {name}  ", accented, *typos))

    ground_truth = {}
    for person_id in range(1_500):
        name, address = f"{generate_word()} {generate_word()}", (
            WORK
            if person_id % 3 == 0
            else f"{person_id // 4} {generate_word()} Lane, QE 2701"
        )
        ground_truth[name, address] = person_id
        for _ in range(rng.randrange(3)):
            ground_truth[
                generate_name_variant(name),
                rng.choice((address, address.upper(), f"{address}\nring twice")),
            ] = person_id
    # Add people with short, common names, each in a different district, and people with rare names who have moved.
    for person_id in range(1_500, 1_800):
        first_name = rng.choice(("John", "Mary", "Alex"))
        last_name = rng.choice(("Smith", "Lee", "Wong"))
        address = f"{person_id} {generate_word()} Way, JB {person_id}"
        ground_truth[f"{first_name} {last_name}", address] = ground_truth[
            f"{first_name[:2]}{first_name[3]}{first_name[2]} {last_name}", address
        ] = person_id
    for person_id in range(1_800, 2_000):
        name = f"{generate_word()} {generate_word()}"
        ground_truth[name, f"1 {generate_word()} Row, KV {person_id}"] = ground_truth[
            name, f"2 {generate_word()} Row, OLM {person_id}"
        ] = person_id
    orders = [
        order(order_id, customer_name=name, shipping_address=address)
        for order_id, (name, address) in enumerate(ground_truth)
    ]
    matches = collect_tuples(
        match_people(make_dataframe(spark, orders)),
        "customer_name",
        "shipping_address",
        "person_id",
    )

    def count_pairs(labels) -> int:
        return sum(comb(size, 2) for size in Counter(labels).values())

    true_positives = count_pairs(
        (ground_truth[name, address], person_id) for name, address, person_id in matches
    )
    assert true_positives / count_pairs(person_id for *_, person_id in matches) > 0.99
    assert true_positives / count_pairs(ground_truth.values()) > 0.99


def test_matching_preserves_order_count_and_deduplicates_customers(spark, data_dirs):
    for tables in ("sf0.01", "awkward"):
        matches = records(customer_record_matching(spark, data_dirs[tables]))
        assert (
            sum(row["orders"] for row in matches)
            == SOURCE_ORDERS.read(spark, data_dirs[tables]).count()
        )
        person_count, name_count = (
            len({row[column] for row in matches})
            for column in ("person_id", "customer_name")
        )
        # The "awkward" dataset assigns names to addresses at random, so most repeated names are different people.
        assert (
            0.8 * name_count
            < person_count
            < (len(matches) if tables == "awkward" else name_count)
        )
    assert customer_record_matching(spark, data_dirs["empty"]).isEmpty()
