import random
from itertools import combinations

import pytest

from riskloom.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    detect_contamination,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_corpus,
    generate_words,
    with_dirty_data,
    table,
)
from tests.support import collect_sorted

ITEM_SCHEMA = "item_id long, text string"


def replace_words(words, positions):
    return ["other" if i in positions else word for i, word in enumerate(words)]


def test_tolerates_at_most_two_substitutions_at_any_position(spark):
    item = generate_words(0, 13)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        generate_words(doc_id + 1, doc_id % 7) + replace_words(item, positions)
        for doc_id, positions in enumerate(edits)
    ]
    docs = with_dirty_data(make_corpus(spark, texts + EDGE_CASE_TEXTS))
    actual = index_by_id(
        detect_contamination(docs, table(spark, ITEM_SCHEMA, [(1, " ".join(item))]))
    )
    assert [actual[n].contaminated for n in range(len(actual))] == [
        len(e) <= 2 for e in edits
    ] + [False] * len(EDGE_CASE_TEXTS)


def test_overlap_offsets_are_exact_regardless_of_case_and_punctuation(spark):
    long_item = generate_words(0, 40)
    short_item = generate_words(1, 8)
    null_id_item = generate_words(2, 15)
    items = [
        (7, long_item),
        (9, long_item),
        (7, long_item),
        (3, short_item),
        (None, null_id_item),
        (4, short_item[:3]),
    ]
    benchmark = table(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(words)) for item_id, words in items] + [(5, None), (6, "")],
    )
    texts = [
        generate_words(3, 30_000)
        + replace_words(long_item, {10, 25})[5:]
        + generate_words(4, 9),
        ", ".join(long_item).upper(),
        generate_words(5, 2) + short_item + null_id_item,
        replace_words(short_item, {7}) + long_item[:10],
    ]
    assert collect_sorted(
        find_benchmark_overlaps(make_corpus(spark, texts), benchmark)
    ) == [
        (0, 7, 30_000, 30_035, 5),
        (1, 7, 0, 40, 0),
        (2, None, 10, 25, 0),
        (2, 3, 2, 10, 0),
    ]


def test_matches_brute_force_alignment_with_many_spurious_seed_hits(spark):
    items = [generate_words(seed, 20, 3) for seed in range(3)]
    texts = [
        generate_words(seed, random.Random(seed).randrange(400), 3)
        for seed in range(5, 105)
    ]

    def has_overlap(text, item):
        for shift in range(-len(item), len(text)):
            matches = [
                i
                for i, word in enumerate(item)
                if 0 <= i + shift < len(text) and text[i + shift] == word
            ]
            if any(last - first < 13 for first, last in zip(matches, matches[10:])):
                return True
        return False

    expected = [
        doc_id
        for doc_id, text in enumerate(texts)
        if any(has_overlap(text, item) for item in items)
    ]
    actual = detect_contamination(
        make_corpus(spark, texts),
        table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items))),
    )
    assert (
        collect_sorted(actual.filter("contaminated"), "doc_id") == expected
        and 5 < len(expected) < 95
    )


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    assert (
        detect_contamination(
            make_corpus(spark, []), table(spark, ITEM_SCHEMA, [(1, "a b c d e f g h")])
        ).collect()
        == []
    )
    assert collect_sorted(
        detect_contamination(
            make_corpus(spark, [generate_words(0, 20)]), table(spark, ITEM_SCHEMA, [])
        )
    ) == [(0, False, 0, 0)]


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedFamily(masks=("111111",))
