"""Byte-pair encoding and tokenizer alignment against the tokenizer libraries."""

import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import documents, odd_texts, prose
from tidemark.llm import byte_pairs, token_alignment

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "'s", "'re", "'ll", "s", "t", "ve", " ", "  ", "\n", "\r\n", "\t", "a", "The", "é", "日本", "1", "²", "!", "—", "　", "\x1c", "▁", "<s>", "😀", "xx" * 9]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_texts(count, size=25):
    rng = random.Random(8)
    return ["".join(rng.choices(PIECES, k=rng.randrange(size))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))


def test_ids_match_the_library_and_decode_to_the_text(spark, vocabulary):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = odd_texts() + mixed_texts(3000)
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark, texts), vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id // 3] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64)
    table = byte_pairs.PerfectHash(keys[:4000])
    assert sorted(table.numbers(keys[:4000])) == list(range(4000))
    assert table.numbers(keys[4000:]).max() < 4000
    assert byte_pairs.PerfectHash(keys[:0]).numbers(keys[:2]).tolist() == [-1, -1]


def test_words_outside_the_vocabulary_are_merged(vocabulary):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for word in ("x" * 3000, "unbelievablyish", "日本語の文章", "aaaaaaab"):
        assert vocabulary.merge(word.encode()) == library.encode_ordinary(word)


def expected_alignment(pair, text):
    """Groups and links of one text, token by token."""
    tokens = next(iter(pair.tokens([" " + text], [" " + text]))) if text else None
    if tokens is None:
        return "", Counter()
    ends = sorted(set(tokens.a_end.tolist()) & set(tokens.b_end.tolist()))
    groups, links = [([], []) for _ in ends], Counter()
    for side, ids, stops in ((0, tokens.a, tokens.a_end), (1, tokens.b, tokens.b_end)):
        for token, stop in zip(ids.tolist(), stops.tolist()):
            groups[next(i for i, end in enumerate(ends) if stop <= end)][side].append(token)
    a_from, b_from = [0, *tokens.a_end.tolist()], [0, *tokens.b_end.tolist()]
    for i, a in enumerate(tokens.a.tolist()):
        for j, b in enumerate(tokens.b.tolist()):
            if a_from[i] < b_from[j + 1] and b_from[j] < a_from[i + 1]:
                links[a, b] += 1
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups), links


@pytest.mark.parametrize("range_bytes", [1 << 16, 40])
def test_alignment_matches_a_token_by_token_search(spark, range_bytes):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    pair = token_alignment.Pair(*files)
    texts = [t[:900] if t else t for t in odd_texts()] + mixed_texts(150, 40) + [prose(i, 60) for i in range(5)]
    aligned = token_alignment.align_tokenizers(documents(spark, texts), *files, range_bytes=range_bytes)
    want = {i * 3: expected_alignment(pair, t) for i, t in enumerate(texts)}
    rows = aligned.collect()
    assert len(rows) == len(texts) and sum(bool(groups) for groups, _ in want.values()) > 60
    for row in rows:
        groups, links = want[row.doc_id]
        assert (row.groups, {(x.a, x.b): x.n for x in row.links}) == (groups, links)
        assert (row.n_groups, row.n_a) == (len([g for g in groups.split(";") if g]), sum(len(g.split("|")[0].split(",")) for g in groups.split(";") if g))
    documents_with = Counter(pair for _, links in want.values() for pair in links)
    best = {a: max(n for (x, _), n in documents_with.items() if x == a) for a, _ in documents_with}
    counts = token_alignment.count_links(aligned)
    for most in (0, 10**6):
        scores = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in token_alignment.score_links(aligned, counts, most).collect()}
        assert scores == {doc: (links.total(), sum(n for p, n in links.items() if documents_with[p] == best[p[0]]), sum(n * documents_with[p] for p, n in links.items()))
                          for doc, (_, links) in want.items() if links}


def test_tokens_match_the_libraries():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    one, other = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    texts = [t for t in mixed_texts(500) if t and "▁" not in t] + ["<|endoftext|> <s>"]
    for text, tokens in zip(texts, token_alignment.Pair(*files).tokens(*[[" " + t for t in texts]] * 2)):
        assert (tokens.a.tolist(), tokens.b.tolist()) == (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text))
    assert list(token_alignment.Pair(*files).tokens([" ▁"], [" ▁"])) == [None]


def test_fragments_can_be_joined_in_any_order():
    rng = random.Random(2)
    ends = lambda: np.array(sorted({*rng.sample(range(1, 400), 90), 400}))
    for _ in range(30):
        a_end, b_end = ends(), ends()
        tokens = token_alignment.Tokens(np.arange(len(a_end)), a_end, np.arange(len(b_end)), b_end)
        cuts = [(0, 0), *sorted(zip(sorted(rng.choices(range(400), k=5)), sorted(rng.choices(range(400), k=5)))), (400, 400)]
        parts = []
        for (a, b), (a_to, b_to) in zip(cuts, cuts[1:]):
            i, j = (tokens.a_end > a) & (tokens.a_end <= a_to), (tokens.b_end > b) & (tokens.b_end <= b_to)
            parts.append(token_alignment.fragment(token_alignment.Tokens(tokens.a[i], a_end[i], tokens.b[j], b_end[j])))
        want = token_alignment.close(tokens)
        left = reduce(lambda x, y: x + y, parts)
        right = reduce(lambda x, y: y + x, parts[::-1])
        for whole in (left.whole(), right.whole()):
            assert (whole.groups, whole.n_groups, sorted(whole.links)) == (want.groups, want.n_groups, sorted(want.links))


def test_empty_tables(spark, vocabulary):
    none = documents(spark, ["x"]).where("false")
    aligned = token_alignment.align_tokenizers(none, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    assert token_alignment.score_links(aligned, token_alignment.count_links(aligned)).count() == 0
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(none, vocabulary), vocabulary).count() == 0
    assert byte_pairs.pre_tokens(pa.array([], pa.string())).first.tolist() == [0]
