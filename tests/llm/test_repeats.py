"""BWT-based repeat detection matches a brute-force count of all sliding windows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.arrays import lengths_to_offsets
from ordermill.llm.bwt import build_shard, merge_transforms, encode_symbols
from ordermill.llm.repeats import (
    find_repeated_passages,
    remove_repeats,
    deduplicate_passages,
)
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    replace_random_words,
    edge_case_texts,
    random_text,
)
from tests.support import physical_plan


def brute_force(texts, length):
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        text[i : i + length]
        for text in contents.values()
        for i in range(len(text) - length + 1)
    )
    expected = {}
    for doc_id, text in contents.items():
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"x" * length
        spans = list(re.finditer(b"x+", repeat_mask))
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(text, repeat_mask, strict=True)
            if not is_repeat
        )
        expected[doc_id] = (
            len(text),
            [span.start() for span in spans],
            [span.end() for span in spans],
            retained_bytes,
        )
    return expected


def brute_force_passages(texts, window_size):
    occurrences = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = list(re.finditer(rb"\S+", content := (text or "").encode()))
        for first, last in zip(tokens, tokens[window_size - 1 :], strict=False):
            occurrences[content[first.start() : last.end()]].append(
                (doc_id, first.start(), last.end())
            )
    expected = {}
    for doc_id, start, end in sorted(
        span for spans in occurrences.values() if len(spans) > 1 for span in spans
    ):
        starts, ends = expected.setdefault(doc_id, ([], []))
        if ends and start <= ends[-1]:
            ends[-1] = end
        else:
            starts.append(start)
            ends.append(end)
    return expected


@settings(deadline=None, database=None)
@given(
    collections=st.lists(
        st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    depth=st.integers(1, 14),
)
def test_merge_sorts_suffixes_and_marks_common_prefixes(collections, depth):
    suffixes, transforms = [], []
    for strings in collections:
        content = np.frombuffer("".join(strings).encode(), np.uint8)
        shard = build_shard(
            encode_symbols(
                content,
                lengths_to_offsets(np.array([len(string) for string in strings])),
            )[0]
        )
        shard_suffixes = [
            string[i:] for string in strings for i in range(len(string) + 1)
        ]
        assert [shard_suffixes[position] for position in shard.positions] == sorted(
            shard_suffixes
        )
        suffixes += [suffix[:depth] for suffix in sorted(shard_suffixes)]
        transforms.append(shard.transform)
    merged = merge_transforms(transforms, depth)
    assert [suffixes[row] for row in merged.interleave] == sorted(suffixes)
    repeated = [
        row
        for row, suffix in enumerate(suffixes)
        if len(suffix) == depth and suffixes.count(suffix) > 1
    ]
    assert sorted(merged.repeated_rows(np.ones(len(suffixes), int))) == repeated

    counts = np.where(np.arange(len(suffixes)) < len(transforms[0]), 3, 1)
    first_shard_rows = [
        row for row in range(len(transforms[0])) if len(suffixes[row]) == depth
    ]
    assert sorted(merged.repeated_rows(counts)) == sorted(
        {*repeated, *first_shard_rows}
    )


@pytest.mark.parametrize(("length", "crowded_bytes"), [(400, 2**21), (25, 200)])
def test_remove_repeats_matches_brute_force(spark, length, crowded_bytes):
    passage = random_text(1, 150)
    rng = random.Random(0)
    texts = [
        *(
            f"{random_text(seed, 30)} {passage} {random_text(-seed - 500, 30)}"
            for seed in range(10, 50)
        ),
        *(replace_random_words(random_text(2, 400), seed, seed) for seed in range(4)),
        *(
            random_text(3, 200),
            random_text(3, 200),
            f"{random_text(4, 100)}|{random_text(4, 100)}",
        ),
        *("a" * length, "b" * (length + 1), "cd" * length, "é" * length),
        # Boundary cases: exactly the minimum length, one byte short, and a repeat split across two documents.
        *(
            f"<{random_text(5, 99)[:length]}>",
            f"[{random_text(5, 99)[:length]}]",
            f"({random_text(5, 99)[: length - 1]})",
        ),
        *(
            random_text(6, 99)[:length],
            random_text(6, 99)[: length // 2],
            random_text(6, 99)[length // 2 : length],
        ),
        *("".join(rng.choices("xxxxxxxxxxxy", k=600)) for _ in range(5)),
    ]
    texts = dict(enumerate(texts)) | edge_case_texts()
    deduplicated_df = remove_repeats(
        awkward(spark, texts), length, crowded_bytes=crowded_bytes
    )
    assert collect_by_doc_id(
        deduplicated_df, "n_bytes", "starts", "ends", "kept"
    ) == brute_force(texts, length)


@pytest.mark.parametrize(("words", "crowded_bytes"), [(50, 2**21), (14, 100), (1, 100)])
def test_find_repeated_passages_matches_brute_force(spark, words, crowded_bytes):
    # All texts are synthetic test data.
    passage = random_text(1, 60)
    min_passage = random_text(5, words)
    split_words = random_text(6, words).split()
    rng = random.Random(0)
    texts = [
        *(
            f"{random_text(seed, 30)} {passage}\n{random_text(-seed - 500, 30)}"
            for seed in range(10, 50)
        ),
        *(replace_random_words(random_text(2, 400), seed, seed) for seed in range(4)),
        *(
            random_text(3, 200),
            random_text(3, 200),
            random_text(3, 200).replace(" ", "\t"),
            f"{random_text(4, 70)} | {random_text(4, 70)}",
        ),
        *("a " * words, "b " * (words + 1), " é\r\n語" * words),
        # Boundary cases: exactly the minimum length, embedded in longer words, and a repeat split across two documents.
        *(min_passage, f"< {min_passage} >", f"({min_passage})"),
        *map(
            " ".join,
            (split_words, split_words[: words // 2], split_words[words // 2 :]),
        ),
        # These words differ only in a byte that anchor selection ignores.
        *(" ".join(rng.choices(["start", "smart"], [11, 1], k=200)) for _ in range(5)),
    ]
    texts = dict(enumerate(texts)) | edge_case_texts()
    passages_df = find_repeated_passages(awkward(spark, texts), words, crowded_bytes)
    assert collect_by_doc_id(passages_df, "starts", "ends") == brute_force_passages(
        texts, words
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "], ["too few words"] * 2])
def test_texts_shorter_than_window_have_no_passages(spark, texts):
    assert find_repeated_passages(documents(spark, enumerate(texts))).isEmpty()


def test_deduplication_removes_whole_characters_and_evaluates_udf_once(spark):
    # In UTF-8, the characters before the passage share their last byte, and those after it share their first byte.
    texts = {1: "aé0123456789äb", 2: "cĩ0123456789öd", 3: "0123456789", 4: None, 5: ""}
    deduplicated_df = deduplicate_passages(documents(spark, texts.items()), 10)
    assert physical_plan(deduplicated_df).count("ArrowEvalPython") == 1
    assert collect_by_doc_id(deduplicated_df, "text") == {
        1: "ab",
        2: "cd",
        4: None,
        5: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
