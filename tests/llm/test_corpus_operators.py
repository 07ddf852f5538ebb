"""Corpus operators against brute-force versions, exact round trips and held-out labels.

All texts, addresses and numbers in this file are made up for the tests.
"""

import base64
import hashlib
import itertools
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter
from fractions import Fraction
from math import log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfsight.llm import (curve_packing, decontamination, language_id, near_duplicates, permutation_index,
                            personal_data, suffix_tree_lm, token_counts, toxicity, web_archive)
from shelfsight.llm.components import connected_components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SYLLABLES = ["ka", "lo", "mi", "ten", "ra", "sho", "vi", "per", "du", "en"]


def words(text):
    return WORD.findall((text or "").encode().lower())


def shingle_set(text, width):
    w = words(text)
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set()


def prose(rnd, n):
    return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 3))) for _ in range(n))


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    out = [prose(rnd, rnd.choice([1, 2, 5, 40, 120])) for _ in range(60)]
    for i in range(10):  # near copies with one changed word, and exact copies
        copy = out[i * 3].split()
        copy[len(copy) // 2] = "changed"
        out += [" ".join(copy), out[i * 3]]
    return [*out, None, "", " \t\n", "Zürich ist SCHÖN 漢字 😀", "x" * 70_000, "a\x1cb c"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(3)


def test_token_counts_match_the_library(docs, texts):
    counter = token_counts.ChunkedCounter(open(tokenizer_file("piece_bpe_32k.model"), "rb").read(), chunk=200, overlap=4)
    long = [*texts, "  " * 900, "漢字かな" * 200, "a b\n" * 300]
    assert [counter.count_long(t) if len(t or "") > 200 else 0 for t in long] == [
        len(counter.model.encode(t)) if len(t or "") > 200 else 0 for t in long]
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), limit=100).collect()}
    for i, t in enumerate(texts):
        n = len(counter.model.encode(t or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((t or "").encode()), n, n > 100)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_match_all_pairs(docs, texts, width):
    sets = [shingle_set(t, width) for t in texts]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs, width=width).collect()}
    assert [(got[i].component_id, got[i].n_shingles, got[i].kept) for i in range(len(sets))] == [
        (g, len(sets[i]), g == i) for i, g in enumerate(group)]
    kept = near_duplicates.drop_near_duplicates(docs, width=width)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_one_row_stays_of_repeated_rows_and_null_ids(spark):
    rows = [(1, "one text that came often")] * 5 + [(None, "one text that came often"), (None, "a second one"),
                                                    (None, "a second one"), (None, None), (2, "a third text")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert sorted(r.text or "" for r in kept.collect()) == ["", "a second one", "a third text", "one text that came often"]


def test_short_texts_at_the_limit_are_linked(spark):
    rnd, rows = random.Random(11), []
    for n, removed in [(5, 1), (10, 2), (15, 3)]:
        for _ in range(700):
            text = [f"{rnd.getrandbits(40):x}" for _ in range(n)]
            rows += [(len(rows), " ".join(text)), (len(rows) + 1, " ".join(text[removed:]))]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in got) and len(got) == len(rows)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 140)}}


def test_archives_round_trip_in_order(spark, tmp_path):
    pages = [(1, "http://www.b.example/x", "<p>é</p>"), (2, None, None), (3, "http://a.b.example/?q=1", "same"),
             (4, "https://b.example/x y", "same"), (5, "http://b.example/x", "WARC/1.1\r\n\r\nbody\r\n\r\n"), (6, "", "")]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    rows = web_archive.merge_runs(web_archive.index_archives(spark, str(tmp_path / "a"))).collect()
    assert [(r.url_key, r.captured_at) for r in rows] == sorted((r.url_key, r.captured_at) for r in rows)
    stored = {"same": 4, "": 6}
    for r in rows:
        payload = dict((p, h or "") for p, _, h in pages)[r.page_id]
        first = stored.get(payload, r.page_id)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert (r.payload_bytes, r.record_type, r.refers_to) == (
            len(payload.encode()), "response" if first == r.page_id else "revisit", None if first == r.page_id else first)
    assert len(rows) == len(pages)


def test_archive_files_are_bounded_and_ranges_follow_each_other(spark, tmp_path):
    rnd = random.Random(19)
    sizes = [rnd.choice([10, 90, 1500, 4000]) for _ in range(150)] + [30_000, 50_000]
    pages = [(i, f"http://site{i % 7}.example/{i % 3}", f"{i:06}" + "x" * n) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    web_archive.write_archives(table, str(tmp_path / "a"), records_per_file=64, file_bytes=6400)
    files = [f.stat().st_size for f in (tmp_path / "a").glob("*.txt")]
    assert all(size < 6400 + 64 * 500 or size > 30_000 for size in files) and sum(size > 30_000 for size in files) == 2
    merged = web_archive.merge_runs(web_archive.index_archives(spark, str(tmp_path / "a")), entries_per_range=40)
    assert merged.rdd.getNumPartitions() == 4
    keys = [(r.url_key, r.captured_at, r.page_id) for r in merged.collect()]
    assert keys == sorted(keys) and sorted(k[2] for k in keys) == list(range(len(pages)))


def test_loser_tree_merges_any_runs():
    rnd = random.Random(2)
    for k in range(7):
        runs = [sorted((rnd.randint(0, 9),) for _ in range(rnd.randint(0, 6))) for _ in range(k)]
        assert [runs[r][i] for r, i in web_archive.LoserTree(runs)] == sorted(itertools.chain(*runs)) if k else True


def test_language_of_held_out_texts(spark):
    rnd = random.Random(3)
    kinds = {"xx": ["tion", "the", "ing", "er", "and"], "yy": ["lich", "keit", "der", "ung", "sch"]}
    rows = [(i, " ".join("".join(rnd.choices(kinds[lang], k=2)) for _ in range(12)), lang)
            for i, lang in enumerate(["xx", "yy"] * 100)] + [(900, None, "xx"), (901, "12 34", "yy"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs, F.col("doc_id") % 4 != 2, tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in language_id.identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:200]) and len(got) == len(rows)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))


def test_texts_stay_if_no_language_was_learned(spark):
    rows = [(1, "some text", None), (2, "12 34", None), (3, "漢字", None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_random_letters_are_in_no_language(spark):
    rnd = random.Random(16)
    rows = [(i, prose(rnd, 30), "xx") for i in range(60)]
    # Made-up noise: letters in no order, and codes with digits beside ordinary words.
    rows += [(100, " ".join("".join(rnd.choices("qwxzjkvbgf", k=8)) for _ in range(30)), None),
             (101, f"{prose(rnd, 8)} 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08", None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id for r in kept.collect()} == {*range(60), 101}


def test_whole_pipeline(spark, tmp_path):
    rnd = random.Random(17)
    item = prose(rnd, 30)
    texts = [prose(rnd, 80) for _ in range(12)]
    # The address is made up.
    texts += [texts[0], texts[1] + " end", f"{texts[2][:100]} {item}", f"{prose(rnd, 50)} a@b.example", None, "12 34", texts[0]]
    rows = [(i, t, "xx", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(packed.doc_id)
    assert len(kept) == 13 and {*range(2, 12), 15} < kept and len(kept & {0, 12, 18}) == 1 == len(kept & {1, 13})
    masked = texts[15].replace("a@b.example", "[EMAIL]")
    ids = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode(masked, add_special_tokens=False).ids
    assert packed[packed.doc_id == 15].length.sum() == len(ids) + 1


def test_forward_sums_all_segmentations():
    pieces = {b"a": .2, b"b": .3, b"ab": .4, b"ba": .1}
    codes = {language_id._piece_code(p): v for p, v in pieces.items()}
    order = np.array(sorted(codes), np.uint64)
    model = language_id.PieceModel(["xx"], order, np.array([[codes[int(c)]] for c in order]), 2)
    got = model.log_probabilities(np.frombuffer(b"abab", np.uint8), np.array([0]), np.array([4]))[0, 0]

    def total(text):
        return sum(v * total(text[len(p):]) for p, v in pieces.items() if text.startswith(p)) if text else 1
    assert got == pytest.approx(np.log(total(b"abab")))


def test_all_pieces_count_and_long_words_are_summed_whole():
    rnd = random.Random(15)
    pieces, longest = language_id.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    assert longest > 8 and language_id._piece_code(b"responsibility") in pieces
    own = {bytes(rnd.choices(b"ab", k=n)): rnd.random() / 9 for n in [1, 2, 3, 5, 9, 13, 13, 20] for _ in range(3)} | {b"a": .1, b"b": .2}
    codes = {language_id._piece_code(p): v for p, v in own.items()}
    order = np.array(sorted(codes), np.uint64)
    table = np.array([[codes[int(c)], codes[int(c)] / 3] for c in order])
    model = language_id.PieceModel(["xx", "yy"], order, table, max(map(len, own)))
    texts = [bytes(rnd.choices(b"ab", k=n)) for n in [1, 7, 23, 24, 25, 26, 47, 48, 49, 72, 100, 3000]]
    ends = np.cumsum([len(t) for t in texts])
    got = model.log_probabilities(np.frombuffer(b"".join(texts), np.uint8), ends - [len(t) for t in texts], ends)
    for text, logs in zip(texts[:-1], got):
        for k, divisor in enumerate([1, 3]):
            sums = [Fraction(1)]
            for end in range(1, len(text) + 1):
                sums.append(sum(Fraction(v / divisor) * sums[end - len(p)] for p, v in own.items() if text[:end].endswith(p)))
            assert logs[k] == pytest.approx(log(sums[-1].numerator) - log(sums[-1].denominator))
    assert np.isfinite(got).all()


def test_benchmark_items_are_found_inside_long_texts(spark):
    rnd = random.Random(4)
    items = [(i, prose(rnd, n)) for i, n in enumerate([8, 30, 60, 400])] + [(4, "two words"), (5, None), (6, "")]
    rows = [(i, f"{prose(rnd, 3000)} {items[i][1].upper()} {prose(rnd, 50)}") for i in range(4)]
    rows += [(4, "Two\nWORDS"), (5, "in a long text of many\ttwo Words more"), (6, None), (7, prose(rnd, 500)), (8, items[3][1][:300])]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i in range(5)), (5, 4)]


def test_benchmark_items_without_an_id_are_found(spark):
    item = prose(random.Random(14), 30)
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "something else")], "doc_id long, text string")
    items = spark.createDataFrame([(None, item), (7, "other words")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(1, None)]
    assert [r.doc_id for r in decontamination.drop_leaked(docs, items).collect()] == [2]


def test_packing_covers_every_token_once(docs, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = curve_packing.pack_documents(docs, path, length=64).toPandas()
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == c for a, n, c in zip(own.start, own.length, own.ids_crc32))
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() in {1, 2, 4, 8, 16, 32, 64}


def test_hilbert_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    path = points[np.argsort(curve_packing.hilbert_index(points, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_suffix_tree_base_is_exact_and_context_helps(spark):
    rnd = random.Random(6)
    common, passage = prose(rnd, 400), prose(rnd, 60)
    rows = [(i, f"{' '.join(rnd.choices(common.split(), k=300))} {passage if i % 2 else ''}") for i in range(40)] + [(50, None)]
    scores = suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1,
                                        common_share=1e-3).toPandas().set_index("doc_id")
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in [*words(t), None])
    total = sum(counts.values())
    for i, t in rows:
        tokens = [*words(t), None]
        assert scores.base_score[i] == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert (scores.n_tokens[i], scores.n_known[i], scores.train_tokens[i]) == (
            len(tokens), sum(w in counts for w in tokens), total)
    held_out = scores[scores.held_out]
    assert held_out.score.sum() > held_out.base_score.sum() and (scores.score < 0).all()


def test_states_after_frequent_words_and_shorter_ones_when_the_longest_is_unknown(spark):
    rnd = random.Random(13)
    follows = {w: rnd.sample("pqrstuvw", k=2) for w in "abcdefgh"}
    rows = []
    for i in range(60):
        text = ["a"]
        while len(text) < 200:  # two words before each follower lies a new one, so only the last word tells it
            text += [f"n{rnd.getrandbits(40)}", w := rnd.choice("abcdefgh"), rnd.choice(follows[w])]
        rows.append((i, " ".join(text)))
    got = suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1)
    plain = suffix_tree_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1, weight=1e9)
    held_out = lambda scores: scores.where("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert held_out(got) > held_out(plain) + 0.1


def longer_context(shorter, depth, training, weight):
    """Predictions after ``depth`` words by plain counting; a context that is no state leaves them to its suffix."""
    follow, states = {}, {}
    for r in training:
        follow.setdefault(r[2 - depth:2], Counter())[r[2]] += 1
    for context, n_next in follow.items():
        total = sum(n_next.values())
        if sum(n * log10((n - 1 + weight * (p := shorter(context, w))) / ((total - 1 + weight) * p)) for w, n in n_next.items()) > 1e-6:
            states[context] = n_next, weight, weight + total

    def predict(context, word):
        n_next, back, norm = states.get(context[-depth:], ({}, 1, 1))
        return (n_next.get(word, 0) + back * shorter(context, word)) / norm
    return predict


def plain_tree_scores(texts, learned, weight):
    runs = [[(a, b, c) for a, b, c in zip(["<s>", "<s>", *w], ["<s>", *w], [*w, None])] for w in map(words, texts)]
    training = [r for rs, ok in zip(runs, learned) if ok for r in rs]
    counts = Counter(r[2] for r in training)
    predict = lambda context, word: counts.get(word, 1) / (len(training) + 1)
    for depth in (1, 2):
        predict = longer_context(predict, depth, training, weight)
    return [sum(log10(predict(r[:2], r[2])) for r in rs) for rs in runs]


@pytest.mark.parametrize("common_share", [2e-7, 4e-4])
def test_suffix_tree_equals_plain_counting(spark, common_share):
    rnd = random.Random(21)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(150):
        text = ["the"]
        while len(text) < 80:
            text += ["of", "the"] if rnd.random() < .2 else [vocabulary[int(rnd.paretovariate(.7)) % 300], "the"] if rnd.random() < .4 \
                else [vocabulary[zlib.crc32(text[-1].encode()) % 300]]
        texts.append(" ".join(text))
    texts += ["", None, "unseen Words only", texts[0], "x " * 500]
    held_out = [i % 7 == 2 for i in range(len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = suffix_tree_lm.score_texts(docs, F.col("doc_id") % 7 == 2, common_share=common_share, bucket_tokens=3000).toPandas()
    got = got.set_index("doc_id").sort_index()
    assert got.score.tolist() == pytest.approx(plain_tree_scores(texts, [not h for h in held_out], 0.5))


def test_rare_words_count_after_frequent_ones_too(spark):
    rows = [(i, " ".join(f"the rare{(i * 7 + k) % 90} end{(i * 7 + k) % 90}" for k in range(20))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few_listed = suffix_tree_lm.score_texts(docs, F.col("doc_id") % 5 == 1, common_share=0.05).toPandas().set_index("doc_id")
    assert few_listed.score.sort_index().tolist() == pytest.approx(plain_tree_scores([t for _, t in rows], [i % 5 != 1 for i in range(60)], 0.5))


def test_scoring_a_bucket_needs_little_more_memory_than_its_positions():
    rnd, n = np.random.default_rng(3), 400_000
    none, no_weights = np.empty(0, np.uint64), np.empty(0)
    hot = suffix_tree_lm.HotContexts(none, no_weights, no_weights, none, np.empty(0, np.int64))
    words = suffix_tree_lm.Vocabulary(np.arange(5000, dtype=np.uint64), np.full(5000, 80), n, 1e-6)
    tree = suffix_tree_lm.SuffixTree(words, hot, hot, 1, 0.5)
    columns = rnd.integers(0, 5000, (3, n)).astype(np.uint64)
    tracemalloc.start()
    got = tree._probabilities(*columns, np.ones(n, bool))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ((got > 0) & (got <= 1)).all() and peak < 2 * columns.nbytes


def test_toxicity_of_held_out_texts(spark):
    rnd = random.Random(7)
    rows = [(i, f"{prose(rnd, 60)}{' nastyword' + rnd.choice(['s', 'er', '']) if i % 5 == 0 else ''}") for i in range(600)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3000, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels, F.col("doc_id") % 3 != 1)).toPandas().set_index("doc_id")
    held_out = [i for i in range(600) if i % 3 == 1]
    assert np.mean([got.predicted[i] == (i % 5 == 0) for i in held_out]) > 0.95 and got.predicted[900] == 0


def test_vector_search_recall(spark):
    rnd = np.random.default_rng(8)
    vectors = rnd.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = permutation_index.search(table, F.col("vec_id") % 100 == 0, k=10).toPandas()
    hits = 0
    for q in range(0, 3000, 100):
        near = np.lexsort((np.arange(3000), -(vectors @ vectors[q])))
        hits += len(set(near[near != q][:10]) & set(got[got.query_id == q].vec_id))
    assert hits / 300 >= 0.9 and got["rank"].max() == 10 and set(got.query_id) == set(range(0, 3000, 100))


@pytest.mark.parametrize("n", [4000, 10_000])
@pytest.mark.parametrize("spread", [0.0, 0.6])
def test_vector_search_recall_in_large_blocks(spark, n, spread):
    rnd = np.random.default_rng(12)
    vectors = rnd.normal(size=(n, 64)) * np.exp(rnd.normal(0, spread, (n, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = permutation_index.search(table.coalesce(1), F.col("vec_id") % 50 == 0).toPandas().groupby("query_id").vec_id.agg(set)
    near = {q: [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20] for q in range(0, n, 50)}
    assert np.mean([len(got[q] & set(near[q])) / 20 for q in near]) >= 0.93


def test_vector_search_order_ties_and_exact_scores(spark):
    rnd = np.random.default_rng(18)
    vectors = np.repeat(rnd.integers(-3, 4, size=(40, 6)).astype(float), 3, axis=0)
    vectors[(vectors == 0).all(axis=1)] = 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = permutation_index.search(table.repartition(3), F.col("vec_id") % 4 == 0, k=7).orderBy("query_id", "rank").collect()
    plain = [(q, place + 1, i, vectors[i] @ vectors[q]) for q in range(0, 120, 4) for place, i in enumerate(
        sorted((i for i in range(120) if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:7])]
    assert [tuple(r) for r in got] == plain


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p, ok) in enumerate(kinds)
             for m in re.finditer(p, text or "") if ok(m.group())]
    return ",".join(s for _, _, s in sorted(found))


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and the card networks' public test numbers.
    texts = ["😀 a@b.com_x@y.com, 1.2.3.4.5.6.7.8 999.1.1.1", "pay 4111 1111-1111 1111 or +49 (30) 1234-5678 9 +", "x@y@z.de",
             "0001.002.003.0255 256.1.1.1", "....@a.b", "", None, "4111111111111112 1 234-5 --6", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6"]
    rnd = random.Random(9)
    texts += ["".join(rnd.choices("ab1.@+- 059(", k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, t in enumerate(texts):
        assert got[i].base_sha256 == hashlib.sha256(plain_spans(t).encode()).hexdigest(), t


def test_personal_data_is_masked_and_very_long_texts_are_safe(spark):
    texts = ["write to a@b.com now", "IBAN GB82 WEST 1234 5698 7654 32.", None, "1" * 200_000, "a" * 200_000 + "@", "1 " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["write to [EMAIL] now", "IBAN [IBAN].", *texts[2:]]


def test_very_many_spans_take_time_in_proportion(spark):
    # Made-up addresses from a range for documentation.
    text = " ".join(f"192.0.2.{i % 256}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = personal_data.find_personal_data(docs).first()
    assert found.n_ip == 100_000 and found.base_sha256 == hashlib.sha256(plain_spans(text).encode()).hexdigest()
    assert time.monotonic() - began < 60


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = tokenizer_file("piece_bpe_32k.model")
    results = [
        token_counts.count_tokens(docs, model), near_duplicates.group_near_duplicates(docs),
        language_id.identify_language(docs, language_id.train_language_model(docs, F.lit(True), model)),
        decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")),
        curve_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")),
        suffix_tree_lm.score_texts(docs, F.lit(False)), personal_data.find_personal_data(docs),
        toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels, F.lit(True))),
        permutation_index.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
