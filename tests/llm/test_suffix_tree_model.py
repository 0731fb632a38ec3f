import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from ledgerlight.llm import queries, suffix_tree_model
from ledgerlight.llm.suffix_tree_model import score_documents, train_suffix_tree
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, read_document_texts
from tests.support import get_data_dir, task_figures


def compute_expected_root_scores(train_rows, rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )


def assert_root_scores(scored_rows, train_rows, rows):
    actual = sort_rows(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-9))
        for row in sort_rows(compute_expected_root_scores(train_rows, rows))
    ]


def collect_scores(spark, model, texts):
    return [
        row.score
        for row in score_documents(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize(
    "broadcast_words", [1_000_000, 50], ids=["all words broadcast", "rare words joined"]
)
def test_root_scores_match_brute_force_on_edge_case_rows(spark, broadcast_words):
    rows = [*EDGE_CASE_ROWS, (1, "NEVER seen, it's")]
    model = train_suffix_tree(
        documents(spark, EDGE_CASE_ROWS), broadcast_words=broadcast_words
    )
    assert len(model.lexicon.words) <= broadcast_words + 1
    assert_root_scores(
        score_documents(documents(spark, rows), model).collect(), EDGE_CASE_ROWS, rows
    )


def test_predicts_from_longest_informative_suffix_and_prunes_others(spark):
    model = train_suffix_tree(documents(spark, [(1, "a x y b"), (2, "c x y d")] * 2000))
    seen_score, unseen_score = collect_scores(spark, model, ["a x y b", "a x y d"])
    assert 10**seen_score == pytest.approx(0.5, abs=0.03) and 10**unseen_score < 0.01
    assert [bool(contexts) for contexts in model.nodes] == [True, False, True, False]


def test_learns_bigram_seen_three_times_in_millions_of_tokens(spark):
    train_rows = [(1, "filler " * 100_000)] * 32 + [(2, "hong kong")] * 3
    model = train_suffix_tree(documents(spark, train_rows), max_depth=1)
    seen_score, unseen_score = collect_scores(spark, model, ["hong kong", "kong hong"])
    assert model.train_tokens > 3_000_000 and seen_score > unseen_score + 5


def compute_expected_tree_scores(train_texts, texts):
    """Yield reference scores from a suffix tree built one context at a time in pure Python."""
    word_counts = Counter(word for text in train_texts for word in [*text.split(), ""])
    n_tokens = word_counts.total()
    denominator = word_counts.total() + len(word_counts) + 1

    def extract_ngrams(text):
        padded = [
            "",
            *(word if word_counts[word] >= 3 else None for word in text.split()),
            "",
        ]
        return [
            tuple(padded[max(end - 5, 0) : end]) for end in range(2, len(padded) + 1)
        ]

    ngram_counts = Counter(
        ngram[start:]
        for text in train_texts
        for ngram in extract_ngrams(text)
        for start in range(len(ngram))
    )
    frequent_successors = defaultdict(dict)
    for ngram, count in ngram_counts.items():
        if len(ngram) > 1 and count >= 3:
            frequent_successors[ngram[:-1]][ngram[-1]] = count
    root_probs = {
        word: (count + 1) / denominator
        for word, count in word_counts.items()
        if count >= 3
    }
    root_probs[None] = 1 - sum(root_probs.values())
    tree = {
        (): (
            {symbol: ngram_counts[symbol,] / n_tokens for symbol in root_probs},
            root_probs,
        )
    }

    def find_node(context):
        return tree.get(context) or find_node(context[1:])

    for context in sorted(frequent_successors, key=len):
        (freqs, priors), successors, context_count = (
            find_node(context),
            frequent_successors[context],
            ngram_counts[context],
        )
        other_count = context_count - sum(successors.values())
        other_freq, other_prior = (
            max(1 - sum(map(probs.get, successors)), 1e-16) for probs in (freqs, priors)
        )
        outcomes = [
            (other_count, other_freq),
            *((count, freqs[symbol]) for symbol, count in successors.items()),
        ]
        if (
            sum(n * math.log(n / context_count / freq) for n, freq in outcomes if n)
            > len(successors) * math.log(n_tokens) / 2
        ):
            smoothed = {
                s: (successors.get(s, other_count * p / other_prior) + 20 * p)
                / (context_count + 20)
                for s, p in priors.items()
            }
            tree[context] = {
                symbol: count / context_count for symbol, count in successors.items()
            }, smoothed
    for text in texts:
        base_score = sum(
            math.log10((word_counts[word] + 1) / denominator)
            for word in [*text.split(), ""]
        )
        yield base_score + sum(
            math.log10(find_node(ngram[:-1])[1][ngram[-1]] / root_probs[ngram[-1]])
            for ngram in extract_ngrams(text)
        )


@pytest.mark.parametrize(
    "most", [0, 40, 100_000], ids=["all joined", "some joined", "all broadcast"]
)
def test_tree_scores_match_brute_force_across_broadcast_limits(spark, most):
    rng = random.Random(2)
    phrases = [
        " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(6))
        for vocab_size in (4, 100) * 15
    ]
    texts = [
        " ".join(rng.choices([*phrases, f"rare{n // 20}"], k=rng.randrange(5)))
        for n in range(900)
    ]
    model = train_suffix_tree(
        documents(spark, enumerate(texts[:800])),
        broadcast_words=most,
        broadcast_runs=most,
    )
    assert (
        len(model.lexicon.words) <= most + 1 and len(model.common_runs.hashes) <= most
    )
    assert collect_scores(spark, model, texts) == pytest.approx(
        list(compute_expected_tree_scores(texts[:800], texts)), rel=1e-9
    )


def test_tree_scores_match_brute_force_with_many_buckets_and_slices(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_model, "_BUCKET_TOKENS", 1000)
    rng = random.Random(3)
    phrases = [" ".join(f"w{rng.randrange(40)}" for _ in range(6)) for _ in range(20)]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(5))) for _ in range(400)]
    model = train_suffix_tree(
        documents(spark, enumerate(texts[:350])), broadcast_words=10, broadcast_runs=10
    )
    assert collect_scores(spark, model, texts) == pytest.approx(
        list(compute_expected_tree_scores(texts[:350], texts)), rel=1e-9
    )


def test_ngram_join_shuffles_few_bytes_per_token(spark):
    rng = random.Random(4)
    phrases = [
        " ".join(f"w{rng.randrange(3000)}" for _ in range(8)) for _ in range(500)
    ]
    docs = documents(
        spark,
        [(doc_id, " ".join(rng.choices(phrases, k=100))) for doc_id in range(1000)],
    )
    model = train_suffix_tree(docs, max_depth=1, broadcast_runs=0)
    with task_figures(spark) as metrics:
        n_tokens = sum(row.n_tokens for row in score_documents(docs, model).collect())
    assert 0 < metrics["shuffleWriteBytes"] < 14 * n_tokens


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    texts = rng.choices(["", "a", "a b", "b a a", "b b", "a rare{}"], k=6000)
    model = train_suffix_tree(
        documents(
            spark, [(doc_id, text.format(doc_id)) for doc_id, text in enumerate(texts)]
        )
    )
    # The unknown word "?" represents the symbol shared by all rare words, but gets only 1 / oov_scale of its probability.
    oov_scale = 2 * texts.count("a rare{}") + 1
    all_texts = [
        " ".join(words)
        for length in range(8)
        for words in product(("a", "b", "?"), repeat=length)
    ]
    scored = zip(all_texts, collect_scores(spark, model, all_texts))
    total = sum(10**score * oov_scale ** text.count("?") for text, score in scored)
    assert 0.999 < total <= 1


def test_empty_tables(spark):
    model = train_suffix_tree(documents(spark, []))
    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert collect_scores(spark, model, []) == []


def test_likelihood_query_matches_brute_force_and_outperforms_root_on_held_out_texts(
    spark,
):
    rows = read_document_texts("sf0.01")
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_rows = queries.document_likelihoods(spark, get_data_dir("sf0.01")).collect()
    assert_root_scores(scored_rows, train_rows, rows)
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
