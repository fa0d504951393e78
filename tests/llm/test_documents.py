"""Each document operator against a direct computation in plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tests.llm.corpus import WORDS, documents, odd_texts, prose
from tidemark.llm import decontamination, language_id, licenses, line_templates, passages, simhash, source_mix, token_arrays, token_counts


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_passages_match_direct_search(spark):
    texts = odd_texts() + [prose(i, 70) + " " + prose(1, 25) + " " + prose(i + 50, 30) for i in range(12)]
    docs, seen, want = documents(spark, texts), set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i * 3] = (b" ".join(w for at, w in enumerate(words) if at not in gone).decode(), len(words), len(gone))
    assert any(removed for *_, removed in want.values())
    assert by_id(passages.remove_repeated_passages(docs, buckets=5), "text", "n_words", "n_removed") == want


def test_windows_with_one_hash_are_told_apart():
    words = passages.spaced(passages.find_words(*passages.text_bytes(passages.pa.array(["a b c a b c x b"]))))
    at = np.arange(7)
    assert passages._repeats(words, at, np.zeros(7, np.uint64), 2).tolist() == [False, False, False, True, True, False, False]


@pytest.mark.parametrize("group_limit", [4096, 2])
def test_simhash_groups_match_all_pairs(spark, group_limit):
    rng = random.Random(1)
    texts = odd_texts() + [prose(1, 200)] * 3
    for _ in range(30):
        words = prose(2, 300).split()
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))

    def mark(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            group[i] = min(group[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 3)
    found = by_id(simhash.near_duplicates(documents(spark, texts), group_limit=group_limit), "fingerprint", "component_id")
    assert found == {i * 3: (m - (1 << 64) if m >> 63 else m, group[i] * 3) for i, m in enumerate(marks)}


def test_token_counts_match_the_library(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(3)
    pieces = [model.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = odd_texts() + ["  two  spaces ", "▁ ▁", "=" * 900, "日" * 500] + ["".join(rng.choices(pieces, k=40)) for _ in range(200)]
    found = by_id(token_counts.token_counts(documents(spark, texts), tokenizer_file("piece_bpe_32k.model"), limit=50), "n_bytes", "n_tokens", "over_limit")
    counts = [len(model.encode(t or "")) for t in texts]
    assert found == {i * 3: (len((t or "").encode()), n, n > 50) for i, (t, n) in enumerate(zip(texts, counts))}


def test_token_sequences_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = odd_texts() + [prose(8, 20_000)]
    folder = f"file://{tmp_path}/tokens"
    shards = token_arrays.write_token_sequences(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), folder, length=64)
    want = [(i * 3, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in enumerate(texts)]
    numbers = sorted(r.shard for r in shards.collect())
    assert [(d, ids.tolist()) for n in numbers for d, ids in token_arrays.documents(folder, n)] == want
    with token_arrays.open_sequences(folder, numbers[0]) as reader:
        assert {c.type.list_size for c in reader.read_next_batch().columns} == {64}
    with token_arrays.open_sequences(folder, numbers[-1]) as reader:
        every = [row for batch in reader for row in batch.to_pylist()]
    assert len(every) > token_arrays._BATCH_ROWS
    for n in (0, 1, len(every) // 2, token_arrays._BATCH_ROWS, len(every) - 1):
        assert {name: values.tolist() for name, values in token_arrays.sequence(folder, numbers[-1], n).items()} == every[n]
    starts = by_id(token_arrays.read_token_digests(shards, folder), "start", "n_tokens")
    assert starts == {d: (sum(len(ids) for e, ids in want if e < d), len(own)) for d, own in want}


def test_languages_of_unseen_texts(spark):
    langs = [lang for lang in WORDS for _ in range(20)]
    texts = [prose(i, 40, lang) for i, lang in enumerate(langs)]
    model = language_id.train(documents(spark, texts, langs))
    unseen = [prose(i + 900, 40, lang) for i, lang in enumerate(langs)]
    found = by_id(language_id.identify(documents(spark, unseen + [None, "", "12 !?"]), model), "lang_pred", "score", "ambiguous")
    assert sum(found[i * 3][0] == lang for i, lang in enumerate(langs)) >= 57
    assert [found[(len(langs) + i) * 3] for i in range(3)] == [("und", 0.0, False)] * 3
    assert all(0 <= score <= 1 for _, score, _ in found.values())


def test_codewords_differ_for_many_languages():
    code = language_id.codewords(40).astype(int)
    assert (code @ code.T - len(code.T) * np.eye(40)).max() < 0.7 * len(code.T)


def test_no_labelled_texts_leave_the_language_open(spark):
    model = language_id.train(documents(spark, ["a b", None]))
    assert {r.lang_pred for r in language_id.identify(documents(spark, ["a b", None]), model).collect()} == {"und"}


def test_documents_stay_when_no_language_is_known(spark):
    docs = documents(spark, ["a b", None, "12 !?", "", "日本"])
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {0, 12}


def test_mix_reaches_targets(spark):
    texts = [prose(i, 10 + i % 30) for i in range(400)] + [None, "", "a b"]
    sources = [f"s{i * i % 7}" for i in range(400)] + [None, "empty", None]
    sizes = source_mix.with_sizes(documents(spark, texts, sources=sources))
    rows = source_mix.mix(sizes, source_mix.targets(sizes)).collect()
    assert sorted(r.doc_id for r in rows) == [i * 3 for i in range(403)]
    own, taken, target = {}, {}, {}
    for r in rows:
        source = sources[r.doc_id // 3]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id // 3] or "")) and 0 <= r.copies <= 2
        own[source] = own.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.copies * r.size
        target[source] = r.target
    names = [*sorted(s for s in own if s), None]
    weight, capped = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:  # give out the budget by weight until no source is above twice its size
        left = 1.5 * sum(own.values()) - sum(2 * own[s] for s in capped)
        share = left / sum(weight[s] for s in names if s not in capped)
        over = {s for s in names if s not in capped and share * weight[s] > 2 * own[s]}
        if not over:
            break
        capped |= over
    assert target == pytest.approx({s: 2 * own[s] if s in capped else share * weight[s] for s in names})
    assert all(target[s] - 12 <= taken[s] <= target[s] for s in names)


def test_mix_takes_all_documents_that_fit(spark):
    sizes = spark.createDataFrame([(1, "long", 6000), (2, "long", 4000), (3, "even", 50), (4, "even", 30), (5, "even", 20), (6, "none", 0)], "doc_id long, source string, size long")
    wanted = spark.createDataFrame([("long", 10000, 5000.0), ("even", 100, 60.0), ("none", 0, 0.0)], "source string, source_size long, target double")
    copies = by_id(source_mix.mix(sizes, wanted), "copies")
    assert [copies[i] for i in (1, 2, 6)] == [(0,), (1,), (1,)]
    assert sum(copies[i][0] * n for i, n in ((3, 50), (4, 30), (5, 20))) >= 50


def test_license_phrases_match_direct_search(spark):
    notice = "Permission is hereby granted, free of charge, to any person who obtains a copy of this software and associated documentation files"
    texts = odd_texts() + ["The MIT License. mit license CC BY cc-by GNU General\nPublic License", "apache licensed cc", "by", f"x {notice} y"]
    found = by_id(licenses.scan_licenses(documents(spark, texts)), "n_words", "found")
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted((at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split())
        n, hits = found[i * 3]
        assert (n, sorted((h.begin, h.label) for h in hits if h.exact)) == (len(words), want)
    assert [(h.label, h.exact) for h in found[(len(texts) - 1) * 3][1]] == [("mit", False)]


def test_each_license_notice_has_its_own_label(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} License"
    gnu = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published"
    texts = {gnu.format("program", ""): {"gpl"}, gnu.format("library", "Lesser "): {"lgpl"}, gnu.format("program", "Affero "): {"agpl"},
             cc.format(" 4.0 International"): {"cc-by"}, cc.format("-ShareAlike 4.0 International"): {"cc-by-sa"}, cc.format("-NonCommercial 3.0 Unported"): {"cc-by-nc"},
             cc.format("-NonCommercial-NoDerivatives 4.0 International"): {"cc-by-nc-nd"},
             gnu.format("library", "Lesser ") + " some words " + cc.format(" 4.0 International"): {"lgpl", "cc-by"}}
    found = by_id(licenses.scan_licenses(documents(spark, list(texts))), "found")
    assert [{x.label for x in found[i * 3][0]} for i in range(len(texts))] == list(texts.values())


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    items = [prose(i + 300, 30) for i in range(6)] + [None, "", "two words"]
    texts, want = odd_texts(), set()
    for k in range(40):
        words = items[k % 6].split()
        for _ in range(k % 5):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([["other"], [], [words[at], "added"]])
        want.add((len(texts) * 3, k % 6))
        texts.append(prose(k + 600, 40) + " " + " ".join(words) + " " + prose(k + 700, 40))
    table = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    rows = decontamination.find_leaks(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want and len(rows) == len(want)
    assert all(r.score >= 0.8 for r in rows)


@pytest.mark.parametrize("changed", [(2, 3, 4), (15, 16, 17), (1, 3, 5, 7), (1, 2, 17, 18), (12, 14, 16, 18)])
def test_benchmark_passages_with_edits_near_an_end_are_found(spark, changed):
    item = [f"word{i}" for i in range(20)]
    edited = " ".join("other" if i in changed else word for i, word in enumerate(item))
    docs = documents(spark, [f"{prose(1, 40)} {edited} {prose(2, 40)}", edited, edited.replace("word9 word10", "other other")])
    rows = decontamination.find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in rows if r.doc_id < 6} == pytest.approx({0: 1 - len(changed) / 20, 3: 1 - len(changed) / 20})
    assert len(rows) == 2


def test_recurring_lines_are_dropped(spark):
    footer = lambda i: f"Read on {i} March at the river house by {['anna', 'otto', 'iris', 'paul', 'emil'][i]}"
    own = [prose(i + 20, 25) for i in range(5)]
    texts = [f"{own[i]}\n{footer(i)}\n\nok" for i in range(5)] + [None, "", "only once here\nonly once here\nonly once here"]
    found = by_id(line_templates.drop_recurring_lines(documents(spark, texts)), "text", "n_lines", "n_dropped")
    assert [found[i * 3] for i in range(5)] == [(f"{own[i]}\n", 4, 2) for i in range(5)]
    assert [found[i * 3] for i in (5, 6, 7)] == [(None, 0, 0), ("", 1, 0), (texts[7], 3, 0)]


def test_short_lines_recur_only_with_the_same_words(spark):
    texts = [f"Home\nPage {i}\n7\n \t\nTo  top" for i in range(4)]
    found = by_id(line_templates.drop_recurring_lines(documents(spark, texts)), "text", "n_dropped")
    assert found == {i * 3: (f"Page {i}\n \t", 3) for i in range(4)}


def test_lines_with_only_a_common_opening_stay(spark):
    ends = ["he left early", "cats are nice", "you should go", "way"]
    texts = [f"I think that {end}\nPage {i} of {i + 9}" for i, end in enumerate(ends)]
    found = by_id(line_templates.drop_recurring_lines(documents(spark, texts)), "text", "n_dropped")
    assert found == {i * 3: (f"I think that {end}", 1) for i, end in enumerate(ends)}


def parse_lines(texts):
    """The lines that recur, by the same rules, one line at a time."""
    parts = lambda line: re.findall(r"[^ \t-\r]+", line)
    lines = [(d, n, parts(line)) for d, text in enumerate(texts) for n, line in enumerate((text or "").split("\n")) if parts(line)]
    leaf = lambda words: (len(words), *["" if re.search("[0-9]", w) else w for w in words[:3]])
    leaves, at_place, documents_of = Counter(), Counter(), defaultdict(set)
    for _, _, words in lines:
        leaves[leaf(words)] += 1
        at_place.update((leaf(words), at, w) for at, w in enumerate(words))
    found = defaultdict(list)
    for d, n, words in lines:
        own = leaf(words)
        fields = [None if re.search("[0-9]", w) or at_place[own, at, w] < max(3, leaves[own] / 4) else w for at, w in enumerate(words)]
        named = sum(not re.search("[0-9]", w) for w in words[3:])
        fixed, late = len(words) - fields.count(None), len(fields[3:]) - fields[3:].count(None)
        if len(words) >= 3 and fixed >= len(words) / 2 and 3 * late >= named:
            found[own, fixed, *fields].append((d, n))
        found[own, len(words), " ".join(words)].append((d, n))
    for key, places in found.items():
        documents_of[key] = {d for d, _ in places}
    return {place for key, places in found.items() if len(documents_of[key]) >= max(3, len(texts) * 0.02 * 10.0 ** -max(0, key[1] - 4)) for place in places}


def test_variable_fields_are_recognised_and_ordinary_sentences_stay(spark):
    rng = random.Random(4)
    names, topics, cities = ([f"{kind}{chr(97 + i)}" for i in range(12)] for kind in ("name", "topic", "city"))
    days = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
    footer = lambda: f"Posted here by {rng.choice(names)} in {rng.choice(topics)} at {rng.choice(cities)} on {rng.choice(days)}"
    texts = [f"{prose(i, 9)}\n{footer()}" for i in range(300)] + odd_texts()
    for i in range(3):
        texts[i] += "\nNo.\nI do not know."
    for i in range(20, 40):
        texts[i] += f"\nBack to top\nPrinted on page {i} of this very long book"
    found = {(r.doc_id // 3, r.line_no) for r in line_templates.recurring_lines(documents(spark, texts)).collect()}
    assert found == parse_lines(texts)
    assert {(i, 1) for i in range(300)} <= found and not {(i, n) for i in range(3) for n in (2, 3)} & found
    assert {(i, n) for i in range(20, 40) for n in (2, 3)} <= found


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["x"]).where("false")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    sizes = source_mix.with_sizes(none)
    shards = token_arrays.write_token_sequences(none, tokenizer_file("word_bpe_49k.json"), str(tmp_path))
    for df in (passages.remove_repeated_passages(none), simhash.near_duplicates(none), token_counts.token_counts(none, tokenizer_file("piece_bpe_32k.model")),
               language_id.identify(none, language_id.train(none)), source_mix.mix(sizes, source_mix.targets(sizes)), licenses.scan_licenses(none),
               decontamination.find_leaks(none, items), decontamination.find_leaks(documents(spark, ["one two three four"]), items.where("false")),
               line_templates.drop_recurring_lines(none), token_arrays.read_token_digests(shards, str(tmp_path))):
        assert df.count() == 0
