"""Quality verdicts, token alignment and conversation tries against brute-force versions.

All texts and chat turns in this file are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsight.llm import conversation_trie, text_quality, token_alignment

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def labelled_texts(rnd, n):
    """Ordinary sentences (1), and the same with a symbol after each word (0)."""
    words = ["river", "stone", "walks", "under", "bright", "sky", "while", "people", "sing", "quiet"]
    for i in range(n):
        text = [f"{rnd.choice(words)}{rnd.choice(['', 's', 'ly'])}" for _ in range(rnd.randint(25, 60))]
        yield i, " ".join(text if i % 3 else [f"{w}%%%" for w in text]), int(i % 3 > 0)


def test_quality_counts_match_brute_force_and_verdicts_hold_on_unseen_texts(spark):
    rnd = random.Random(1)
    odd = [None, "", "a", " \n", "\n\n", "a\na\n\na", "a b " * 9, "é漢 x|#", "w " * 200_000]
    odd += ["".join(rnd.choices(["a ", "b ", "c\n", "\n", "#", "é "], k=rnd.randint(0, 80))) for _ in range(400)]
    rows = [(i, t, q, None) for i, t, q in labelled_texts(rnd, 600)] + [(1000 + i, t, None, 5) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known int, kept int").repartition(3)
    labels = docs.where("doc_id < 300 OR doc_id > 1390").select("doc_id", F.col("known").alias("quality"))
    judged = {r.doc_id: r for r in text_quality.judge_quality(docs, text_quality.train_quality(docs, labels)).collect()}
    assert len(judged) == len(rows)
    for doc_id, text, _, _ in rows:
        r = judged[doc_id]
        assert tuple(r[1:6]) == expected_counts(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    unseen = [(judged[i].kept, bool(q)) for i, _, q, _ in rows if i < 600 and i >= 300]
    assert np.mean([kept == good for kept, good in unseen]) > 0.97


def test_quality_without_labels_keeps_what_passes_the_limits(spark):
    docs = spark.createDataFrame([(1, "one two three " * 9), (2, " ".join(map(str, range(50)))), (None, None)], "doc_id long, text string")
    model = text_quality.train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert sorted((r.doc_id or 0, r.kept) for r in text_quality.judge_quality(docs, model).collect()) == [
        (0, False), (1, False), (2, True)]
    assert text_quality.judge_quality(docs.limit(0), model).count() == 0


PARTS = ["a", "b ", "the ", " ", "  ", "\n", "é", "漢字", "😀", "don't", "'s ", "<|endoftext|>", "<s>", "<0x41>", "\t",
         " ", "12", "...", "!!", " Hello", "​", "\u0085", "\r\n", "᠎", "\x00", "ﬁ"]


@pytest.fixture(scope="module")
def aligner():
    with open(A_FILE, encoding="utf-8") as a, open(B_FILE, "rb") as b:
        return token_alignment.Aligner(a.read(), b.read())


def expected_alignment(aligner, text):
    """(groups, linked pairs, tokens of A, of B, groups) from the whole text's tokens; None without tokens."""
    if not text:
        return None
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return None
    a_ends, b_ends = np.cumsum([*map(len, a_bytes)]).tolist(), np.cumsum([*map(len, b_bytes)]).tolist()
    groups, start = [], 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
                               for ids, ends in ((a, a_ends), (b, b_ends))))
        start = end
    links = Counter(i * token_alignment.B_IDS + j for i, e, x in zip(a, a_ends, a_bytes) for j, f, y in zip(b, b_ends, b_bytes)
                    if max(e - len(x), f - len(y)) < min(e, f))
    return ";".join(groups), dict(links), len(a), len(b), len(groups)


def found_alignment(closed):
    return closed and (closed.groups.rstrip(";"), dict(zip(closed.pairs.tolist(), closed.times.tolist())), *closed[3:])


def test_fragments_join_in_any_order_to_the_alignment_of_the_whole_text(aligner):
    rnd = random.Random(2)
    for i in range(1500):
        text = "".join(rnd.choices(PARTS + ["▁"] * (i % 7 == 0), k=rnd.randint(1, 25)))
        expected = expected_alignment(aligner, text)
        assert found_alignment(aligner.close([aligner.between.split(text)])[0]) == expected
        cuts = sorted({0, len(text), *rnd.choices(range(len(text) + 1), k=rnd.randint(0, 8))})
        parts = [token_alignment.fragment(aligner, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        while len(parts) > 1:
            k = rnd.randrange(len(parts) - 1)
            parts[k:k + 2] = [token_alignment.join(aligner, *parts[k:k + 2])]
        assert found_alignment(token_alignment.finish(aligner, parts[0])) == expected


def test_forgotten_segments_are_learned_again(aligner, monkeypatch):
    monkeypatch.setattr(aligner, "max_segments", 20)
    rnd = random.Random(6)
    for _ in range(200):
        texts = ["".join(rnd.choices(PARTS, k=rnd.randint(1, 9))) for _ in range(5)]
        found = aligner.close([aligner.between.split(t) for t in texts])
        assert [found_alignment(c) for c in found] == [expected_alignment(aligner, t) for t in texts]


@pytest.mark.parametrize("share", [2e-7, 0.01])
def test_alignment_of_a_table_matches_brute_force(spark, aligner, tmp_path, share):
    rnd = random.Random(3)
    texts = [None, "", " ", "▁", "x" * 3000, *["".join(rnd.choices(PARTS, k=rnd.choice([3, 20, 300]))) for _ in range(60)]]
    texts += texts[5:15]
    docs = spark.createDataFrame([(i if i != 7 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    aligned = token_alignment.align_tokens(docs.repartition(3), A_FILE, B_FILE, chunk=100)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{tmp_path}/aligned")
    rated = token_alignment.rate_links(spark.read.parquet(f"{tmp_path}/aligned"), common_share=share).collect()
    expected = [expected_alignment(aligner, t) or ("", {}, 0, 0, 0) for t in texts]
    docs_with = Counter(pair for e in expected for pair in e[1])
    highest = defaultdict(int)
    for pair, n in docs_with.items():
        highest[pair // token_alignment.B_IDS] = max(highest[pair // token_alignment.B_IDS], n)
    assert len(rated) == len(texts)
    for r in rated:
        groups, links, n_a, n_b, n_groups = expected[7 if r.doc_id is None else r.doc_id]
        best = sum(n for pair, n in links.items() if docs_with[pair] == highest[pair // token_alignment.B_IDS])
        assert (r.groups, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == (
            groups, n_a, n_b, n_groups, sum(links.values()), best, sum(n * docs_with[p] for p, n in links.items()))


def test_alignment_of_an_empty_table(spark, tmp_path):
    none = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE)
    none.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{tmp_path}/none")
    assert token_alignment.rate_links(spark.read.parquet(f"{tmp_path}/none")).count() == 0


def expected_trie(rows, others):
    """(nodes, ends) of the trie by walking over all prefixes."""
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple((role, text) for *_, role, text in sorted(t)) for c, t in turns.items()}
    members, children, leaves, saved, nodes = defaultdict(list), defaultdict(set), {}, {}, []
    for c, t in turns.items():
        for k in range(len(t) + 1):
            members[t[:k]].append(c)
            if k:
                children[t[:k - 1]].add(t[:k])
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = sum(saved[p] for p in children[path]) + (len(members[path]) - 1) * len(path[-1][1].encode() if path else b"")
        ends = ",".join(str(c) for c in sorted(members[path]) if turns[c] == path)
        nodes.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                      len(children[path]), leaves[path], saved[path], sha256(ends.encode()).hexdigest()))
    return nodes


def test_trie_matches_brute_force(spark):
    rnd = random.Random(4)
    rows = [(c, t, rnd.choice(["user", "assistant", None]) if t % 5 == 4 else "user", rnd.choice(["hi", "hi", "hello é", None]))
            for c in range(-3, 40) for t in range(rnd.choice([1, 2, 7, 8, 9, 16, 17, 30]))]
    rows += [(50 + k, t, "user", "same") for k in range(3) for t in range(40)]  # equal conversations over several rows of columns
    rows += [(60, None, "user", "first"), (60, 0, "user", "b"), (60, 0, "user", "a"), (60, 0, "user", "a"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    others = spark.createDataFrame([(70,), (5000,), (5,), (None,)], "conv_id long")
    trie = conversation_trie.build_trie(turns.repartition(5), others)
    digests = {r.node: r.digest for r in conversation_trie.end_digests(trie.ends).collect()}
    got = [(*r[:7], digests.get(r.node, sha256(b"").hexdigest())) for r in trie.nodes.collect()]
    assert sorted(got, key=str) == sorted(expected_trie(rows, [70, 5000, 5]), key=str)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.build_trie(none).nodes.count() == 0
    assert conversation_trie.end_digests(conversation_trie.build_trie(none).ends).count() == 0
    only = conversation_trie.build_trie(none, spark.createDataFrame([(4,), (9,)], "conv_id long")).nodes.collect()
    assert [tuple(r[:7]) for r in only] == [(4, 0, None, 2, 0, 1, 0)]
