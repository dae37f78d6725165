"""Compare the generic operators with brute-force implementations on random input."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col

from shelfline.operators.edits import find_nearest_text, count_single_edit_matches
from shelfline.operators.graphs import connected_components, resolve_link_chains
from shelfline.operators.joins import skew_join
from shelfline.operators.medians import lower_median
from shelfline.operators.ordering import number_rows
from shelfline.operators.packing import pack_in_order
from shelfline.operators.similarity import find_similar_items
from shelfline.operators.tiling import build_tiles
from tests.support import make_df, settings, values


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def generate_random_strings(rng, count, max_length):
    return {
        "".join(rng.choices("0aé\N{HIKING BOOT}", k=rng.randint(1, max_length)))
        for _ in range(count)
    }


def test_rows_are_numbered_in_order_across_partitions(spark):
    numbers = random.Random(1).choices([7] * 100 + list(range(200)), k=3000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            make_df(spark, "value int", zip(numbers)), [col("value")], "place", start=2
        )
    assert numbered_df.rdd.getNumPartitions() > 4
    assert [tuple(row) for row in numbered_df.collect()] == list(
        enumerate(sorted(numbers), 2)
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="int"):
        skew_join(
            make_df(spark, "id int", [[1]]), make_df(spark, "id bigint", [[1]]), "id"
        )


@pytest.mark.parametrize("band_width", [1, 40])
def test_lower_median(spark, band_width):
    rng = random.Random(2)
    groups = {
        key: [Decimal(rng.randrange(-20, 400)) / 4 for _ in range(key + 1)]
        for key in range(60)
    }
    rows = [
        (key, price) for key, prices in groups.items() for price in [*prices, None]
    ] + [(99, None)]
    medians_df = lower_median(
        make_df(spark, "key int, price decimal(19,2)", rows),
        "key",
        "price",
        "median",
        band_width,
    )
    assert dict(values(medians_df)) == {
        key: statistics.median_low(prices) for key, prices in groups.items()
    }


@pytest.mark.parametrize(("limit", "fan_in"), [(1, 512), (7, 6), (100, 16)])
def test_packing_matches_sequential_next_fit(spark, limit, fan_in):
    rng = random.Random(limit)
    items, expected = [], []
    for key, num_items in enumerate([1, 2, 30, 150]):
        sizes = rng.choices(
            [1, 1, 2, 3, 5, limit, limit + 1, max(1, limit // 2)], k=num_items
        )
        batch_no, batch_size = 0, limit
        for offset, size in zip(accumulate(sizes, initial=0), sizes):
            batch_no, batch_size = (
                (batch_no + 1, size)
                if batch_size + size > limit
                else (batch_no, batch_size + size)
            )
            items.append((key, offset, size, sum(sizes)))
            expected.append((key, offset, batch_no))

    packed_df = pack_in_order(
        make_df(spark, "key int, offset bigint, size bigint, total bigint", items),
        "key",
        limit,
        fan_in,
    )
    assert values(packed_df, "key", "offset", "batch_no") == expected


def test_link_chains_resolve_to_terminal_node_or_null_on_cycle(spark):
    rng = random.Random(3)
    links = {node: node + 1 for node in range(70)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
    }
    links |= {node: rng.choice([0, 101, *range(200, 330)]) for node in range(200, 320)}

    def resolve_chain(node):
        path = [node]
        while path[-1] in links and len(path) <= len(links):
            path.append(links[path[-1]])
        return (
            (node, None, None) if path[-1] in links else (node, path[-1], len(path) - 1)
        )

    resolved_df = resolve_link_chains(
        make_df(spark, "node bigint, target bigint", links.items())
    )
    assert values(resolved_df) == [resolve_chain(node) for node in sorted(links)]


def test_connected_components_on_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99)), (45, 45)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = {node: node for node in range(300)}
    for src, dst in edges:
        low, high = sorted([expected[src], expected[dst]])
        expected = {
            node: low if label == high else label for node, label in expected.items()
        }

    nodes_df = make_df(spark, "node bigint", zip(expected))
    assert (
        dict(
            values(
                connected_components(
                    nodes_df, make_df(spark, "node bigint, neighbour bigint", edges)
                )
            )
        )
        == expected
    )


def test_tiles_are_small_and_cover_each_pair_exactly_once(spark):
    rows = [("large", x, None) for x in range(60)] + [
        ("large", None, y) for y in range(45)
    ]
    tiles_df = build_tiles(
        make_df(
            spark,
            "key string, x int, y int",
            [*rows, ("small", 1, None), ("small", None, 2)],
        ),
        "key",
        "xy",
        8,
    )
    pairs_per_tile = [
        [(key, *pair) for pair in product(xs, ys)] for key, xs, ys in tiles_df.collect()
    ]

    assert sorted(sum(pairs_per_tile, [])) == [
        *product(["large"], range(60), range(45)),
        ("small", 1, 2),
    ]
    assert max(map(len, pairs_per_tile)) < 60 * 45 / 10


def test_counts_codes_at_edit_distance_one(spark):
    rng = random.Random(5)
    codes = generate_random_strings(rng, 150, 5)
    keys = (generate_random_strings(rng, 300, 7) | {"a" * 5000}) - codes
    expected = {
        key: [code for code in codes if len(key) < 9 and edit_distance(key, code) == 1]
        for key in keys
    }

    result_df = count_single_edit_matches(
        make_df(spark, "key string", zip(keys)),
        make_df(spark, "code string", zip(codes)),
    )
    assert values(result_df) == sorted(
        (key, len(matches), min(matches))
        for key, matches in expected.items()
        if matches
    )


def test_nearest_text_across_tiles(spark):
    rng = random.Random(6)
    queries = [
        (key, text)
        for key in (1, 2, 3)
        for text in sorted(generate_random_strings(rng, 25, 9) | {""})
    ]
    choices = [
        (key, text, rng.randrange(10**6))
        for key in (1, 2, 4)
        for text in sorted(generate_random_strings(rng, 20, 9) | {""})
    ]
    expected = [
        (
            key,
            text,
            *min(
                (edit_distance(text, choice), id_, choice)
                for choice_key, choice, id_ in choices
                if choice_key == key
            ),
        )
        for key, text in queries
        if key != 3
    ]
    queries_df = make_df(spark, "key int, text string", queries)
    choices_df = make_df(spark, "key int, choice string, choice_id int", choices)
    assert values(find_nearest_text(queries_df, choices_df, "key", edge=4)) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)])
def test_finds_valid_jaccard_match_whenever_one_exists(spark, threshold):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(90)]
    items = {0: [], 1: []}
    for size in [*range(1, 28), 42, 48, 52] * 5:
        base_words = rng.sample(vocabulary, size)
        for _ in range(rng.choice([1, 2, 3])):
            num_dropped, num_added = (rng.randint(0, size // 5 + 1) for _ in range(2))
            items[len(items)] = base_words[num_dropped:] + rng.sample(
                vocabulary, num_added
            )

    valid_matches = defaultdict(dict)
    for (item_id, words), (other_id, other_words) in product(items.items(), repeat=2):
        if item_id != other_id and words:
            similarity = Fraction(
                len({*words} & {*other_words}), len({*words, *other_words})
            )
            if similarity >= threshold:
                valid_matches[item_id][other_id] = float(similarity)

    matches = values(
        find_similar_items(
            make_df(spark, "id bigint, words array<string>", items.items()), threshold
        )
    )
    assert [item_id for item_id, _, _ in matches] == sorted(valid_matches)
    assert all(
        valid_matches[item_id].get(other_id) == similarity
        for item_id, other_id, similarity in matches
    )


@pytest.mark.parametrize("size", [16, 24, 48, 396])
def test_large_sets_match_when_unrelated_sets_share_their_prefix(spark, size):
    """The smaller set is a subset exactly at the threshold; unrelated sets rank first for the pair's prefix words."""
    shared_words = [f"s{i}" for i in range(size)]
    prefix = shared_words[: size // 4]
    suffix = shared_words[size // 4 :]
    unique_words = [f"o{i}" for i in range(size // 4)]
    frequent_words = [f"c{i}" for i in range(2 * size)]
    items = [(1, shared_words), (2, unique_words + shared_words)]
    items += [
        (key, [*prefix, *frequent_words[: 2 * size - key % 8]]) for key in range(10, 18)
    ]
    items += [(key, [*suffix, *frequent_words, f"u{key}"]) for key in range(20, 40)]

    matches_df = find_similar_items(
        make_df(spark, "id bigint, words array<string>", items), Fraction(4, 5)
    )
    assert values(matches_df.filter("id < 3")) == [(1, 2, 0.8), (2, 1, 0.8)]


@pytest.mark.parametrize(("shared", "own"), [(15, 3), (39, 6)])
def test_finds_matches_among_thousands_of_sets_with_shared_boilerplate(
    spark, shared, own
):
    """Each set has one match exactly at the threshold and is nearly as similar to every other set."""
    boilerplate = [f"s{i}" for i in range(shared)]
    num_unique = (shared + own) // 9
    items = [
        (
            key,
            boilerplate
            + [
                f"o{key}-{n}" if n < num_unique else f"p{key // 2}-{n}"
                for n in range(own)
            ],
        )
        for key in range(4000)
    ]
    matches = values(
        find_similar_items(
            make_df(spark, "id bigint, words array<string>", items), Fraction(4, 5)
        )
    )
    assert all(
        other_id == item_id ^ 1 and similarity == 0.8
        for item_id, other_id, similarity in matches
    )
    assert len(matches) >= 0.995 * len(items)
