"""Test chaining and edit distance against quadratic references, and passage removal against all-pairs alignment."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm.chaining import PassageRules, Run, chain_runs, edit_distance
from rooftree.llm.fuzzy_passages import (
    MAX_GROUP_WORDS,
    remove_fuzzy_passages,
    build_router,
)
from rooftree.llm.queries import deduplicated_passages
from rooftree.llm.routing import PairPartitioner
from rooftree.llm.seeding import scatter_common
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    apply_random_edits,
    frame,
    make_edge_case_documents,
    random_sentence,
    records,
    read_sample_documents,
    with_conflicting_columns,
    split_words,
)


def levenshtein_prefix_distances(left, right):
    """Return the Levenshtein distance from `left` to each prefix of `right`."""
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row


@settings(max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=90), st.lists(st.integers(0, 3), max_size=90)
)
def test_edit_distance(left, right):
    assert edit_distance(left, right) == levenshtein_prefix_distances(left, right)[-1]


@settings(max_examples=200)
@given(
    st.sets(
        st.tuples(st.integers(0, 100), st.integers(0, 100), st.integers(4, 30)),
        min_size=1,
        max_size=25,
    )
)
def test_first_chain_has_highest_score(matches):
    def can_chain(left, right):
        return left.stop - 4 < right.start and left.source_stop - 4 < right.source_start

    def gap_cost(left, right):
        return 0.25 * (right.start - left.stop + right.source_start - left.source_stop)

    runs = sorted(
        Run(start, start + length, source, source + length)
        for start, source, length in matches
    )
    scores = {}
    for run in runs:
        predecessor_scores = [
            score - gap_cost(prev, run)
            for prev, score in scores.items()
            if can_chain(prev, run)
        ]
        scores[run] = run.stop - run.start + max([0, *predecessor_scores])

    best, *others = chain_runs(runs, PassageRules(gap_cost=0.25))
    assert sum(run.stop - run.start for run in best) - sum(
        map(gap_cost, best, best[1:])
    ) == max(scores.values())
    assert sorted(run for chain in (best, *others) for run in chain) == runs
    assert all(all(map(can_chain, chain, chain[1:])) for chain in (best, *others))


def test_routing_limits_fan_out_and_avoids_skew_from_common_seeds():
    rng = np.random.default_rng(1)
    router = PairPartitioner(groups=300, fan_out=8)
    rules = PassageRules()
    seeds = np.column_stack(
        [rng.integers(-(2**62), 2**62, 300_000), np.arange(300_000)]
    )
    seeds[::3, 0] = 7
    seeds_by_group = dict(enumerate(np.split(seeds, 300)))
    for hop in range(3):
        received = {}
        for sender, group_seeds in seeds_by_group.items():
            batches = router.send(
                scatter_common(rules, group_seeds, min(sender, 299)), sender, hop
            )
            assert len(batches["group"]) <= 8
            for group, payload in zip(
                batches["group"].tolist(), batches["entries"].to_pylist()
            ):
                received[group] = received.get(group, b"") + payload
        seeds_by_group = {
            group: np.frombuffer(data, np.int64).reshape(-1, 2)
            for group, data in received.items()
        }
        assert max(map(len, seeds_by_group.values())) < 2000
    assert sum(map(len, seeds_by_group.values())) == len(seeds)
    assert all(
        (((group_seeds[:, 0] >> 30) % 300) == group).all()
        for group, group_seeds in seeds_by_group.items()
    )


def test_routes_seeds_of_two_billion_words_to_bounded_groups_in_one_shuffle():
    router = build_router(2 * 10**9)
    keys = np.random.default_rng(2).integers(-(2**62), 2**62, (20_000, 2))
    batches = router.send(keys, sender=5)
    for group, payload in zip(
        batches["group"].tolist(), batches["entries"].to_pylist()
    ):
        assert (
            (np.frombuffer(payload, np.int64)[::2] >> 30) % router.groups == group
        ).all()
    assert all(
        n_words / build_router(n_words).groups <= MAX_GROUP_WORDS
        for n_words in (0, 2 * 10**9, 10**13)
    )


@pytest.fixture(scope="module")
def planted(spark):
    long_text = random_sentence("long", 300)
    threshold_text = random_sentence("fifty", 50)
    short_text = random_sentence("short", 45)
    repeated_text = random_sentence("inner", 70)
    bodies = {
        "source": f"{random_sentence('lead', 400)} {long_text} {random_sentence('a', 40)} {threshold_text} {random_sentence('b', 40)} {short_text}",
        "exact": long_text,
        "shouted": long_text.upper().replace("É", "é"),
        "fuzzy": apply_random_edits(long_text, 1, 15),
        "fifty": threshold_text,
        "short": short_text,
        "two": f"{long_text} {random_sentence('own', 40)} {threshold_text}",
        "self": f"{repeated_text} {random_sentence('between', 30)} {repeated_text}",
    }
    texts = {
        name: f"{random_sentence(name + '<', 60)} {body}\n{random_sentence(name + '>', 60)}"
        for name, body in bodies.items()
    }
    docs = [(doc_id, text, name) for doc_id, (name, text) in enumerate(texts.items())]
    rows = records(
        remove_fuzzy_passages(
            frame(spark, docs, "doc_id long, text string, name string")
        )
    )
    return {row["name"]: row for row in rows}


def test_removes_duplicate_passages_and_keeps_first_occurrence(planted):
    removed = {
        name: row["n_removed_words"] for name, row in planted.items() if name != "fuzzy"
    }
    assert removed == {
        "source": 0,
        "exact": 300,
        "shouted": 300,
        "fifty": 50,
        "short": 0,
        "two": 350,
        "self": 70,
    }
    assert planted["source"]["clean_text"] == planted["source"]["text"]
    assert (
        planted["exact"]["clean_text"]
        == f"{random_sentence('exact<', 60)} \n{random_sentence('exact>', 60)}"
    )
    assert planted["exact"]["passages"] == [
        dict(start=60, stop=360, source_id=0, source_start=460, identity=1.0)
    ]
    assert random_sentence("own", 40) in planted["two"]["clean_text"]


def test_detects_full_edited_passage_with_correct_identity(planted):
    [passage] = planted["fuzzy"]["passages"]
    words = split_words(planted["fuzzy"]["text"])[passage["start"] : passage["stop"]]
    edits = min(
        levenshtein_prefix_distances(
            words, split_words(planted["source"]["text"])[passage["source_start"] :]
        )
    )
    assert (
        len(words) >= 285
        and passage["start"] >= 60
        and random_sentence("fuzzy>", 60) in planted["fuzzy"]["clean_text"]
    )
    assert passage["identity"] == pytest.approx(1 - edits / len(words))


@pytest.mark.parametrize(
    "min_words, identity, expected",
    [(50, 0.8, 4), (50, 0.9, 8), (50, 1.0, 50), (20, 0.7, 2)],
)
def test_seed_length_equals_guaranteed_exact_match_length(
    min_words, identity, expected
):
    assert PassageRules(min_words, identity).seed_words == expected


def test_detects_short_passages_down_to_min_identity(spark):
    cases = list(
        product(
            (80, 85, 90, 95), (50, 60, 70, 80), ("even", "random", "mixed"), range(5)
        )
    )
    docs = []
    for case_idx, case in enumerate(cases):
        # Generate synthetic passages with the maximum number of edits the target identity allows.
        identity_pct, length, edit_pattern, _ = case
        rng, words, edits = (
            random.Random(str(case)),
            random_sentence(case, length).split(),
            length * (100 - identity_pct) // 100,
        )
        evenly_spaced = [(edit + 1) * length // (edits + 1) for edit in range(edits)]
        source = list(words)
        for pos in (
            evenly_spaced
            if edit_pattern == "even"
            else rng.sample(range(1, length - 1), edits)
        ):
            new_word = f"w{rng.random()}"
            source[pos] = (
                rng.choice([new_word, "", f"{new_word} {words[pos]}"])
                if edit_pattern == "mixed"
                else new_word
            )
        for doc_id, body in enumerate((source, words), 2 * case_idx):
            docs.append(
                (
                    doc_id,
                    f"{random_sentence((doc_id, '<'), 30)} {' '.join(body)} {random_sentence((doc_id, '>'), 30)}",
                )
            )

    rows = records(remove_fuzzy_passages(frame(spark, docs)).orderBy("doc_id"))
    assert not Counter(
        case[0] for case, row in zip(cases, rows[1::2]) if row["n_removed_words"] < 50
    )
    for case, source, duplicate in zip(cases, rows[::2], rows[1::2]):
        assert source["passages"] == []
        for passage in duplicate["passages"]:
            words = split_words(duplicate["text"])[passage["start"] : passage["stop"]]
            edits = min(
                levenshtein_prefix_distances(
                    words, split_words(source["text"])[passage["source_start"] :]
                )
            )
            assert 30 <= passage["start"] and passage["stop"] <= 30 + case[1]
            assert 1 - edits / len(words) >= passage["identity"] >= 0.8


def test_short_repeats_do_not_cause_self_alignment(spark):
    docs = [
        (
            n,
            f"{random_sentence((n, '<'), 70)} {random_sentence(n, n)} {random_sentence(n, n)} {random_sentence((n, '>'), 70)}",
        )
        for n in range(4, 14)
    ]
    docs.append(
        (
            0,
            " ".join(
                word
                for word in random_sentence("stammer", 40).split()
                for _ in range(7)
            ),
        )
    )
    assert (
        records(remove_fuzzy_passages(frame(spark, docs)).where("n_removed_words > 0"))
        == []
    )


def test_handles_edge_cases_and_high_frequency_passage(spark):
    shared_docs = [
        (doc_id, f"{random_sentence(doc_id, 20)} {random_sentence('no id', 80)}")
        for doc_id in range(200, 260)
    ]
    docs = [*make_edge_case_documents(), *shared_docs, shared_docs[0]]
    rows = records(remove_fuzzy_passages(with_conflicting_columns(frame(spark, docs))))
    assert len(rows) == len(docs)
    for row in rows:
        if row["doc_id"] in range(200, 260):
            assert (row["clean_text"], row["passages"][0]["source_id"]) == (
                f"{random_sentence(row['doc_id'], 20)} ",
                None,
            )
        else:
            assert (row["clean_text"], row["passages"]) == (row["text"] or "", [])


def test_earlier_overlapping_phrases_do_not_mask_duplicate_passage(spark):
    words = random_sentence("patchwork", 50).split()
    phrases = [
        f"{random_sentence(start, 20)} {' '.join(words[start : start + 25])} {random_sentence(-start, 21)}"
        for start in range(26)
    ]
    docs_df = frame(spark, enumerate([*phrases, " ".join(words), " ".join(words)]))
    result_df = remove_fuzzy_passages(docs_df).where("n_removed_words > 0")
    assert_rows_equal(result_df.select("doc_id", "n_removed_words"), [(27, 50)])


def test_fragments_below_min_length_do_not_mask_duplicates(spark):
    words = random_sentence("boilerplate", 51).split()
    notice = random_sentence("notice", 51).split()
    fragments = [words[:49], words[2:]]
    texts = [*fragments, words, *fragments, words]
    texts += [notice[:49], notice[2:], notice, [*notice[:25], "changed", *notice[26:]]]
    result_df = remove_fuzzy_passages(
        frame(spark, enumerate(map(" ".join, texts)))
    ).where("n_removed_words > 0")
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "n_removed_words", "passages[0].source_id as id"
        ),
        [(5, 51, 2), (9, 51, 8)],
    )


def replace_words(words, positions):
    """Replace the words at `positions` with unique synthetic words."""
    return [
        f"x{pos}{word}" if pos in positions else word for pos, word in enumerate(words)
    ]


def embed_in_documents(bodies):
    """Build one document per word list, padded with a unique prefix and suffix."""
    return [
        (
            n,
            f"{random_sentence((n, '<'), 25)} {' '.join(words)} {random_sentence((n, '>'), 25)}",
        )
        for n, words in enumerate(bodies)
    ]


def test_bridges_contiguous_edits_within_edit_budget(spark):
    cases = [(100, 42, 15), (100, 40, 20), (120, 48, 24), (100, 39, 22)]
    bodies = []
    for length, start, edits in cases:
        words = random_sentence((start, edits), length).split()
        bodies += [words, replace_words(words, range(start, start + edits))]
    result_df = remove_fuzzy_passages(frame(spark, embed_in_documents(bodies))).where(
        "n_removed_words > 0"
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_removed_words"), [(1, 100), (3, 100), (5, 120)]
    )


@pytest.mark.parametrize("fragments", [1, 15])
def test_fragments_before_and_after_source_do_not_mask_near_duplicate(spark, fragments):
    words = random_sentence("source", 60).split()
    partial_copies = [words[:33], words[27:]] * fragments
    docs = embed_in_documents(
        [*partial_copies, words, *partial_copies, replace_words(words, range(5, 55, 7))]
    )
    result_df = remove_fuzzy_passages(frame(spark, docs)).where("n_removed_words > 0")
    actual_df = result_df.selectExpr(
        "doc_id", "n_removed_words", "passages[0].source_id"
    )
    assert_rows_equal(actual_df, [(len(docs) - 1, 60, len(partial_copies))])


def test_detects_exact_duplicate_with_single_rare_seed(spark):
    notice = random_sentence("notice", 49).split()
    result_df = remove_fuzzy_passages(
        frame(
            spark,
            embed_in_documents([*[notice] * 10, [*notice, "Last"], [*notice, "Last"]]),
        )
    )
    assert_rows_equal(
        result_df.where("n_removed_words > 0").select("doc_id", "n_removed_words"),
        [(11, 50)],
    )


def test_exhaustive_search_detects_duplicate_sharing_only_common_seeds(spark):
    prefix = random_sentence("line", 12).split()
    suffix = random_sentence("rest", 40).split()
    docs_df = frame(
        spark,
        embed_in_documents(
            [
                *[prefix] * 20,
                prefix + suffix,
                *[prefix] * 20,
                prefix + replace_words(suffix, range(0, 40, 4)),
            ]
        ),
    )
    result_df = remove_fuzzy_passages(docs_df, PassageRules(max_holders=None)).where(
        "n_removed_words > 0"
    )
    assert_rows_equal(result_df.select("doc_id", "n_removed_words"), [(41, 52)])


def has_fuzzy_duplicate_passage(words, source):
    """Return whether a span of at least 50 words aligns to `source` with an edit rate of at most 20%.

    The span's first and last words must match. The DP table has one row of edit distances per start position.
    """
    columns = np.arange(len(source) + 1)
    unreachable = 10**6
    distances = np.zeros((0, len(columns)), int)
    for mismatches in np.array(words)[:, None] != np.array(source):
        costs = np.where(
            mismatches, unreachable, np.vstack([distances, 0 * columns])[:, :-1]
        )
        lengths = np.arange(len(costs), 0, -1)
        if ((lengths >= 50) & (5 * costs.min(axis=1) <= lengths)).any():
            return True
        costs[:-1] = np.minimum(
            costs[:-1], np.minimum(distances[:, 1:], distances[:, :-1]) + 1
        )
        distances = (
            np.minimum.accumulate(
                np.insert(costs, 0, unreachable, axis=1) - columns, axis=1
            )
            + columns
        )
    return False


@pytest.fixture(scope="module")
def patchwork():
    """Return synthetic documents with partial or edited passages, and the IDs of those that duplicate earlier ones."""
    rng = random.Random(5)
    passages = [random_sentence(("patch", n), 60 + 10 * n).split() for n in range(6)]
    bodies = []
    for doc_id in range(150):
        words = rng.choice(passages)
        start = rng.randrange(len(words) - 30)
        block = [f"b{doc_id}.{pos}" for pos in range(rng.randrange(28))]
        fragment = words[start : start + rng.randint(20, 48)]
        edited_text = apply_random_edits(" ".join(words), doc_id, doc_id % 30)
        bodies.append(
            rng.choice(
                [
                    fragment,
                    edited_text.split(),
                    words[:start] + block + words[start + len(block) :],
                ]
            )
        )
    docs = embed_in_documents(bodies)
    doc_words = [split_words(text) for _, text in docs]

    def has_earlier_match(doc_id):
        # Documents with fewer than 40 words in common cannot share a passage.
        sources = (
            source
            for source in doc_words[:doc_id]
            if sum(map(set(source).__contains__, doc_words[doc_id])) >= 40
        )
        return any(
            has_fuzzy_duplicate_passage(doc_words[doc_id], source) for source in sources
        )

    return docs, set(filter(has_earlier_match, range(len(docs))))


@pytest.mark.parametrize(
    ("options", "least_recall"),
    [
        ({}, 0.95),
        ({"group_words": 2000, "fan_out": 3}, 0.95),
        ({"rules": PassageRules(max_holders=None)}, 1),
    ],
    ids=["default", "several hops", "exhaustive"],
)
def test_recall_against_all_pairs_alignment(spark, patchwork, options, least_recall):
    docs, expected = patchwork
    result_df = remove_fuzzy_passages(frame(spark, docs), **options).where(
        "n_removed_words > 0"
    )
    actual = {row["doc_id"] for row in records(result_df)}
    assert (
        len(expected) > 60
        and actual <= expected
        and len(actual) >= least_recall * len(expected)
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"tile_words": 1500, "group_words": 500}],
    ids=["one tile", "many tiles"],
)
def test_duplicates_sharing_only_common_seeds_match_correct_source(spark, options):
    bodies, expected = [], []
    for n_common, n_rare in [(12, 0), (10, 0), (9, 1), (30, 0), (42, 0)]:
        words = random_sentence(
            (n_common, n_rare), 52 if n_common == 12 else 50
        ).split()
        distractors = [words[:n_common]] * 10
        expected.append((len(bodies) + 21, 25, 25 + len(words), len(bodies) + 10, 25))
        bodies += [
            *distractors,
            words,
            *distractors,
            replace_words(words, range(n_common + n_rare, len(words), 4)),
        ]
    result_df = remove_fuzzy_passages(
        frame(spark, embed_in_documents(bodies)), **options
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "inline(passages)").drop("identity"), expected
    )


def test_detects_all_duplicates_when_every_seed_is_common(spark, patchwork):
    docs, expected = patchwork
    rows = records(
        remove_fuzzy_passages(
            frame(spark, docs), PassageRules(max_holders=1), tile_words=4000
        )
    )
    assert {row["doc_id"] for row in rows if row["passages"]} == expected
    for row in rows:
        for passage in row["passages"]:
            words = split_words(row["text"])[passage["start"] : passage["stop"]]
            edits = min(
                levenshtein_prefix_distances(
                    words,
                    split_words(docs[passage["source_id"]][1])[
                        passage["source_start"] :
                    ],
                )
            )
            assert passage["source_id"] < row["doc_id"] and len(words) >= 50
            assert 1 - edits / len(words) >= passage["identity"] >= 0.8


def test_identical_texts_fully_match_first_occurrence(spark):
    docs = [
        *((doc_id, random_sentence("same", 50)) for doc_id in (None, 4, 9)),
        (2, random_sentence("brief", 49)),
        (3, random_sentence("brief", 49)),
    ]
    result_df = remove_fuzzy_passages(frame(spark, docs)).selectExpr(
        "doc_id", "clean_text", "inline(passages)"
    )
    assert_rows_equal(
        result_df, [(4, "", 0, 50, None, 0, 1.0), (9, "", 0, 50, None, 0, 1.0)]
    )


def test_handles_empty_input(spark):
    assert records(remove_fuzzy_passages(frame(spark, []))) == []


def test_query_removes_exact_duplicates_and_preserves_unique_text(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row for row in records(deduplicated_passages(spark, data_dir))
    }
    seen, repeated_words, missed_words = set(), 0, 0
    for doc_id, text in sorted(read_sample_documents(data_dir)):
        words = split_words(text.lower())
        repeated = {8: set(), 50: set()}
        for length, covered in repeated.items():
            for start in range(len(words) - length + 1):
                if (ngram_hash := hash(tuple(words[start : start + length]))) in seen:
                    covered.update(range(start, start + length))
                seen.add(ngram_hash)
        removed = {
            pos
            for passage in rows_by_id[doc_id]["passages"]
            for pos in range(passage["start"], passage["stop"])
        }
        assert repeated[8] or rows_by_id[doc_id]["text"] == text
        repeated_words += len(repeated[50])
        missed_words += len(repeated[50] - removed)
    assert repeated_words > 0 and missed_words == 0
