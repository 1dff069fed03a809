"""Each operator against a brute-force version, a round trip or held-out rows, on small tables with odd rows.

All texts here are made up for the tests.
"""

import random
from collections import Counter
from math import ceil, exp, floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from custrank.llm import (
    chunked_bpe,
    components,
    contamination,
    filter_audit,
    importance,
    jobs,
    language,
    mixture,
    repeated_spans,
    shards,
    simhash,
    target_resampling,
    token_planes,
    toxicity,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, shard string, start string"


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty, blank, very long and repeated rows, and columns named like those that operators add."""
    words = random.Random(1).choices(["red", "blue", "green", "stone", "river", "cloud"], k=40_000)
    texts = [None, "", " \n\t ", "one", "a b c d e f g", "a b c d e f g", " ".join(words), "éß \U0001f642  x"]
    rows = [(k, text, None if k == 3 else "en", None if k == 4 else "web", "x", "y", "z") for k, text in enumerate(texts)]
    return [*rows, rows[5], (None, "a b c d e f g", "en", "web", None, None, None)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_feistel_is_a_permutation_with_an_inverse(spark):
    for size in (1, 2, 7, 97, 1000):
        numbers = spark.range(size).select("id", F.col("id").alias("place"))
        placed = shards.permute(numbers, "place", size, seed=3)
        rows = placed.collect()
        assert sorted(row.place for row in rows) == list(range(size))
        back = shards.permute(placed, "place", size, seed=3, inverse=True).collect()
        assert all(row.id == row.place for row in back)
    assert [row.id for row in rows] != [row.place for row in rows]


def test_shards_are_even_gapless_and_independent_of_partitions(odd, empty, odd_rows):
    placed = shards.assign_shards(odd, 4, "doc_id", "text")
    rows = placed.collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == len(odd_rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    key = lambda row: (str(row.doc_id), row.shard, row.slot)
    again = shards.assign_shards(odd.repartition(5), 4, "doc_id", "text").collect()
    assert sorted(map(key, rows)) == sorted(map(key, again))
    assert shards.assign_shards(empty, 4, "doc_id").count() == 0


def test_written_shards_hold_every_row(spark, odd, odd_rows, tmp_path):
    shards.write_shards(odd, str(tmp_path / "shards"), 3)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 3
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(odd_rows)


def slow_fingerprint(text):
    import re

    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_match_their_definition(odd):
    for row in simhash.fingerprints(odd).join(odd.select("doc_id", "text").distinct(), "doc_id").collect():
        assert row.simhash % (1 << 64) == slow_fingerprint(row.text)


def test_every_close_pair_of_fingerprints_is_linked(spark):
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 4, 5)}
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "simhash long")).collect()
    close = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {frozenset(row) for row in found} == close


def test_components_are_the_smallest_reachable_nodes(spark):
    chain = [(k, k + 1) for k in range(30)] + [(50, 40), (40, 50), (60, 60), (None, 1), (99, 45), (45, 50)]
    found = dict(components.connected_components(spark.createDataFrame(chain, "node long, other long")).collect())
    assert found == {k: 0 for k in range(31)} | {40: 40, 45: 40, 50: 40, 99: 40}


def test_near_duplicate_groups(odd, empty):
    groups = {(row.doc_id, row.component_id) for row in simhash.near_duplicate_groups(odd).collect()}
    assert {(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 4), (None, 4)} <= groups
    kept = simhash.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 3, 4, 6, 7]
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    alone, copy = "some text that nobody else has", "a text that was copied word for word"
    rows = [(1, copy, "x"), (2, copy, "y"), (2, alone, "z"), (2, alone, "z"), (None, copy, None), (None, "no id here", "a"), (None, "no id here", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = simhash.keep_one_of_each_group(documents)
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == [(0, "no id here"), (1, copy), (2, alone)]
    assert kept.columns == documents.columns


def test_short_items_are_found_by_their_own_length(spark):
    documents = spark.createDataFrame([(1, "so: the ANSWER is blue!"), (2, "the answer was blue"), (3, "yes"), (4, None)], "doc_id long, text string")
    items = [(1, "The answer is"), (2, "the answer is blue"), (3, "yes"), (4, "is the answer"), (5, "so the answer is blue")]
    found = contamination.contained_items(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id, row.item_shingles) for row in found.collect()) == [(1, 1, 1), (1, 2, 1), (1, 5, 1)]


def test_own_columns_with_the_names_of_results(spark):
    rows = [(k, f"text {k}", "en", "web", "mine", "own", "p") for k in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_source string, mix_lang string, _place string")
    sample = mixture.sample_mixture(documents, token_share=1.0).select(documents.columns).collect()
    assert len(sample) == 40 and {(row.mix_source, row.mix_lang) for row in sample} == {("mine", "own")}
    assert {row._place for row in shards.assign_shards(documents, 3, "doc_id").collect()} == {"p"}


def test_contradicting_targets_give_a_warning():
    # All of source a is English, so a cannot have three quarters of the tokens and English one quarter.
    with pytest.warns(UserWarning, match="contradict"):
        mixture.rake(np.array([[4.0, 0.0], [2.0, 2.0]]), [np.array([3.0, 1.0]), np.array([1.0, 3.0])])


def test_contained_items_match_brute_force(spark, odd, empty):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate((3, 5, 6, 15, 40, 64, 15))] + [(8, None), (9, "")]
    noise = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{noise(300)} {text.upper() if text else ''}.\n{noise(200)}" for _, text in items]
    texts += [" ".join(items[4][1].split()[: int(40 * share)]) for share in (0.7, 0.8, 0.85, 0.95)]
    texts += [noise(50), None, texts[3]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, items[3]], "item_id long, text string")

    def runs(text, length=5):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[k : k + length]) for k in range(len(words) - length + 1)}

    wanted = {
        (d, i) for d, text in enumerate(texts) for i, item in items if runs(item) and len(runs(item) & runs(text)) >= 0.8 * len(runs(item))
    } | {(d, 0) for d, text in enumerate(texts) if runs(items[0][1], 3) <= runs(text, 3)}
    found = contamination.contained_items(documents, benchmark).collect()
    assert len(found) == len(wanted) and {(row.doc_id, row.item_id) for row in found} == wanted
    clean = contamination.drop_contaminated(documents, benchmark)
    assert {row.doc_id for row in clean.collect()} == set(range(len(texts))) - {d for d, _ in wanted}
    assert contamination.contained_items(empty, benchmark).count() == 0
    assert contamination.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()


def test_languages_of_held_out_rows(spark, odd, empty, small_folder):
    documents = jobs.table(spark, small_folder, "documents")
    found = jobs.document_languages(spark, small_folder).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0
    model = language.learn_languages(documents)
    by_id = {row.doc_id: row for row in language.predict_languages(odd, model).collect()}
    assert [by_id[k].lang_pred for k in (0, 1, 2)] == ["und"] * 3 and by_id[6].lang_pred in model.languages
    assert language.keep_identified(odd, model).columns == odd.columns
    unlearned = language.learn_languages(empty)
    assert {row.lang_pred for row in language.predict_languages(odd, unlearned).collect()} == {"und"}


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    for size in (0, 1, 9, token_planes.BLOCK_IDS + 3):
        ids = np.random.default_rng(1).integers(0, 1 << 32, size, dtype=np.uint32)
        assert (token_planes.from_planes(token_planes.to_planes(ids, kind), size, kind) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, empty, odd_rows, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(jobs.tokenizer_path()), 0
    token_planes.write_tokens(odd, str(tmp_path / "a"), jobs.tokenizer_path(), 2)
    found = token_planes.read_tokens(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [row.doc_id for row in found] == sorted((row[0] for row in odd_rows), key=lambda x: (x is not None, x))
    texts = {row[0]: row[1] for row in odd_rows}
    for row in found:
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_planes.write_tokens(empty, str(tmp_path / "b"), jobs.tokenizer_path(), 2)
    assert token_planes.read_tokens(spark, str(tmp_path / "b")).count() == 0


def test_words_encoded_apart_give_the_same_ids():
    encoder = token_planes.Encoder(open(jobs.tokenizer_path(), encoding="utf-8").read(), 2)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "Bc", "é", "'s", "1", ".", ",", "\x1f", "\xa0", "　", "x y", "\x85", "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    assert encoder.encode(texts) == [ids + encoder.end for ids in encoder.plain(texts)]


def brute_force_neighbours(vectors):
    whole = {k: [floor(256 * float(np.float32(x))) for x in v] for k, v in vectors.items()}
    wanted = []
    for q in (k for k in whole if k % 50 == 0):
        others = [(-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q and len(v) == len(whole[q])]
        wanted += [(q, rank, k, -score) for rank, (score, k) in enumerate(sorted(others)[:5], 1)]
    return sorted(wanted)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {k: rng.normal(size=6).round(1).tolist() for k in range(300)} | {300: [0.0] * 6, 301: [3.0, -2.0]}
    rows = [*vectors.items(), (400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, []), (None, [1.0] * 6), (450, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == brute_force_neighbours(vectors)
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_nearest_of_even_short_and_very_large_vectors(spark):
    rng = np.random.default_rng(5)
    one_hot = {k: [float(k % 7 == i) for i in range(7)] for k in range(60)}
    even = {k: rng.choice([0.25, 0.5, -1.0, 2.0], 3).tolist() for k in range(100, 160)} | {200: [1.0, 1.0], 201: [0.0, -1.0]}
    large = {k: (rng.normal(size=4) * 10.0 ** rng.integers(0, 8)).tolist() for k in range(250, 310)}
    large |= {350: [0.5, 0.0, 0.0, 0.0], 351: [3e12, -1.0, 0.0, 0.0], 352: [-3e12, 2e6, 0.0, 1.0]}
    vectors = one_hot | even | large
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    limit = vector_search.LARGEST_SCORE
    wanted = [(*row[:3], max(-limit, min(limit, row[3]))) for row in brute_force_neighbours(vectors)]
    assert [tuple(row) for row in found] == wanted
    # The largest finite numbers still take part.
    extreme = spark.createDataFrame([(0, [1.0]), (1, [3e38]), (2, [-3e38])], "vec_id long, embedding array<float>")
    assert [row.vec_id for row in vector_search.nearest_vectors(extreme, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2]


def test_repeated_passages_are_cut_and_clean_texts_left(spark, odd, empty):
    rng = random.Random(6)
    sentence = lambda: " ".join("".join(rng.choices("klmnoprst", k=6)) for _ in range(9)).capitalize() + ". "
    text = lambda n: "".join(sentence() for _ in range(n))
    passage, own = text(7), [text(5) for _ in range(6)]
    texts = [own[0] + passage + own[1], own[2] + passage.replace(". ", ".\n") + own[3], own[4], own[5], own[5]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in repeated_spans.remove_repeated_spans(documents).collect()}
    assert found.keys() == {1, 4}
    assert found[1].text == own[2] + own[3] and found[1].n_removed == 7
    assert found[4].text == ""
    assert all("".join(repeated_spans.sentences_of(x)) == x for x in [*texts, "", "a, b.\n\n c! d", "x. " * 50 + "y, z " * 40])
    assert repeated_spans.remove_repeated_spans(empty).count() == 0
    repeated_spans.remove_repeated_spans(odd).collect()


def test_copies_lose_their_last_short_sentences(spark):
    rng = random.Random(11)
    sentence = lambda n: " ".join("".join(rng.choices("klmnoprst", k=6)) for _ in range(n)).capitalize() + ". "
    texts = ["".join(map(sentence, lengths)) for lengths in ([12, 12, 3, 2], [30, 4], [9, 9, 9, 9, 1], [3, 18])]
    documents = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    found = repeated_spans.remove_repeated_spans(documents).collect()
    assert {(row.doc_id, row.text) for row in found} == {(k, "") for k in range(4, 8)}


def test_repeated_passages_without_marks_or_spaces_are_found(spark):
    rng = random.Random(12)
    spaced = lambda n: " ".join("".join(rng.choices("klmnoprst", k=6)) for _ in range(n)) + " "
    # Random letters, no real text.
    unspaced = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    texts = []
    for text in (spaced, unspaced):
        passage, single = text(80), text(20)
        texts += [text(40) + passage + text(40), text(33) + passage + text(55), single, single]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in repeated_spans.remove_repeated_spans(documents).collect()}
    assert found.keys() == {1, 3, 5, 7}
    assert found[3].text == found[7].text == ""
    assert len(found[1].removed_text.split()) >= 60 and found[1].removed_text in texts[0]
    assert len(found[5].removed_text) >= 60 and found[5].removed_text in texts[4]
    assert all("".join(repeated_spans.sentences_of(x)) == x for x in [*texts, " \n ", "  " + texts[0], "\u4e00 a\u4e01\n" * 30])


def test_raking_meets_all_margins_and_sampling_follows(spark, odd, empty, small_folder):
    tokens = np.random.default_rng(7).uniform(1, 9, (3, 4, 2))
    targets = [np.array([1, 2, 3]), np.array([4, 3, 2, 1]), np.array([1, 1])]
    raked = mixture.rake(tokens, targets)
    for axis, target in enumerate(targets):
        margin = raked.sum(axis=tuple(k for k in range(3) if k != axis))
        assert np.allclose(margin, target / target.sum(), atol=1e-6)
    probability, weight = mixture.sampling_rates(tokens, raked, 0.5)
    assert np.isclose((tokens * probability).sum(), 0.5 * tokens.sum()) and probability.max() <= 1 <= weight.min()
    ratio = probability * weight * tokens / raked
    assert np.allclose(ratio, ratio.flat[0])
    sample = mixture.sample_mixture(odd, token_share=1.0)
    assert set(odd.columns) <= set(sample.columns)
    assert mixture.sample_mixture(empty).count() == 0


def test_repeated_rows_give_rare_cells_their_target_share(spark):
    rows = [(k, f"text {k:06d}", "en", "rare" if k % 10 == 0 else "common") for k in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"rare": 1, "common": 1}}
    sample = mixture.repeat_by_weight(mixture.sample_mixture(documents, targets=targets))
    counts = dict(sample.groupBy("source").count().collect())
    assert abs(counts["rare"] / sum(counts.values()) - 0.5) < 0.03


def test_every_one_of_many_sources_has_its_share(spark):
    rows = [(k, f"text {k:06d}", "en" if k % 3 else "de", f"source{k % 500}") for k in range(5000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rates = mixture.sample_mixture(documents).select("mix_probability", "mix_weight").distinct().collect()
    rates = [row.mix_probability * row.mix_weight for row in rates]
    assert max(rates) < 1.5 * min(rates)
    targets = {"source": {"source499": 1, "source7": 3}}
    kept = mixture.sample_mixture(documents, targets=targets, token_share=0.001)
    assert {row.source for row in kept.collect()} <= {"source499", "source7"}
    found = []
    for most in (10_000, 0):
        sample = mixture.sample_mixture(documents.where("doc_id % 7 < 5"), targets={"lang": {"de": 2, "en": 1}}, most_in_memory=most)
        found.append({row.doc_id: (row.mix_probability, row.mix_weight) for row in sample.collect()})
    assert found[0].keys() == found[1].keys()
    assert np.allclose(list(found[0].values()), [found[1][k] for k in found[0]], rtol=1e-5)


def test_topics_in_any_letter_case(spark):
    # Made-up texts; the address belongs to nobody.
    texts = {
        "NO WARRANTY": "legal", "a licence": "legal", "LICENSE": "legal", "to ann.b@example.org": "contact", "2 @ 3": "general",
        "HTTP://x": "web", "@you see www.x": "web", "a | b": "tabular", "": "general",
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert dict(rows.select("text", mixture.topic_of(F.col("text"))).collect()) == texts


def test_resampling_prefers_texts_like_the_target(spark, odd, empty):
    rng = random.Random(8)
    text = lambda words: " ".join(rng.choices(words, k=60))
    good, bad = ["tree", "leaf", "root", "bark"], ["zz", "qq", "xx", "vv"]
    rows = [(k, text(good if k % 2 else bad)) for k in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(text(good),) for _ in range(20)], "text string")
    found = importance.resample(documents, target, kept_share=0.5).collect()
    assert sorted(row.rank for row in found) == list(range(1, 101))
    assert sum(row.doc_id % 2 for row in found) >= 98
    assert importance.resample(odd, target).count() == ceil(0.8 * odd.count())
    assert importance.resample(empty, target).count() == 0


def test_importance_weights_equal_counted_ratios(spark):
    texts = ["tree leaf tree", "leaf", "", None, "root bark root bark leaf", "tree leaf tree"]
    wanted = ["tree leaf", "leaf leaf tree"]

    def grams(text):
        words = (text or "").split()
        return words + list(zip(words, words[1:]))

    def shares(collection):
        counts = Counter(gram for text in collection for gram in grams(text))
        total = sum(counts.values()) + (1 << importance.BUCKET_BITS)
        return lambda gram: (counts[gram] + 1) / total

    target, raw = shares(wanted), shares(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = importance.importance_weights(documents, spark.createDataFrame([(x,) for x in wanted], "text string"))
    weights = {row.doc_id: row.log_weight for row in found.collect()}
    for k, text in enumerate(texts):
        ratios = [log(target(gram) / raw(gram)) for gram in grams(text)]
        if ratios:
            assert weights[k] == pytest.approx(importance.TYPICAL_GRAMS * sum(ratios) / len(ratios))
        else:
            assert weights[k] == min(weights.values())


def test_chain_feeds_earlier_probabilities_to_later_models(spark):
    # Made-up words; "either" holds where one of the two earlier categories does, each shown by its own word.
    def row(k):
        first, second = k % 2, k // 2 % 2
        return k, f"filler{k % 7} " + "aaxx " * first + "bbyy " * second, first, second, int(first or second)

    rows = spark.createDataFrame([row(k) for k in range(400)], "doc_id long, text string, a int, b int, either int")
    chain = toxicity.fit_chain(rows, ["a", "b", "either"])
    for found in chain.predict(rows).join(rows, "doc_id").where("doc_id < 28").collect():
        buckets, earlier = set(toxicity.word_buckets([found.text])[1].tolist()), []
        for link in chain.links:
            known = dict(zip(link.buckets.tolist(), link.word_weights))
            score = link.constant + sum(known.get(x, 0.0) for x in buckets) + sum(p * w for p, w in zip(earlier, link.earlier_weights, strict=True))
            earlier.append(1 / (1 + exp(-score)))
        assert (found.a_probability, found.b_probability, found.either_probability) == pytest.approx(tuple(earlier))
        assert (found.either_probability > 0.5) == found.either


def test_toxicity_chain_on_held_out_texts(spark, odd, empty):
    rng = random.Random(9)
    # Invented stand-ins for abusive words; their endings vary.
    plain, abusive = [f"word{k}" for k in range(200)], ["grumblo", "snarfix"]

    def row(k):
        toxic = k % 4 == 0
        words = rng.choices(plain, k=50) + ([rng.choice(abusive) + rng.choice(["", "en", "a"])] * 2 if toxic else [])
        rng.shuffle(words)
        return k, " ".join(words), int(toxic), int(toxic and any("snarf" in word for word in words))

    rows = spark.createDataFrame([row(k) for k in range(800)], "doc_id long, text string, toxic int, severe int")
    chain = toxicity.fit_chain(rows.where("doc_id < 600"), ["toxic", "severe"])
    found = chain.predict(rows.where("doc_id >= 600")).join(rows, "doc_id").collect()
    assert all((row.toxic_probability > 0.5) == row.toxic and (row.severe_probability > 0.5) == row.severe for row in found)
    assert chain.predict(odd).count() == odd.count() and chain.predict(empty).count() == 0
    unlearned = toxicity.fit_chain(rows.limit(0), ["toxic", "severe"])
    assert {row.toxic_probability for row in unlearned.predict(odd).collect()} == {0.5}


def test_checksums_are_of_the_written_ids(spark, small_folder):
    assert jobs.encoded_tokens(spark, small_folder).count() == jobs.table(spark, small_folder, "documents").count()


def test_unions_and_intersections_of_ascending_lists():
    rng = random.Random(21)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.randint(0, 40))) for _ in range(rng.randint(0, 5))]
        assert filter_audit.union(lists) == sorted(set().union(*lists))
        if len(lists) > 1:
            assert filter_audit.common(*lists[:2]) == sorted(set(lists[0]) & set(lists[1]))
    places = list(range(0, 900, 3))
    assert [filter_audit.gallop(places, 5, bound) for bound in (0, 16, 450, 897, 898, 2000)] == [5, 6, 150, 299, 300, 300]


def test_filters_in_every_order_match_brute_force(spark, empty, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_ROWS", 50)
    rng = random.Random(22)
    rows = [(rng.choice(["a", "a", "a", "b", ""]), k // 2 if k % 9 else None, *[rng.random() < x for x in (0.5, 0.3, 0.1)], k % 5 == 0 or None) for k in range(400)]
    table = spark.createDataFrame(rows, "part string, doc_id long, X boolean, Y boolean, Z boolean, good boolean")
    found = {(row.part, row.filter_order, row.step): row for row in filter_audit.audit_filters(table, ["X", "Y", "Z"], ["good"]).collect()}
    assert len(found) == 3 * 6 * 3
    orders = ["XYZ", "XZY", "YXZ", "YZX", "ZXY", "ZYX"]
    removed = {}
    for part in ("a", "b", ""):
        for order in orders:
            left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                fails = lambda row, f: row["XYZ".index(f) + 2]
                gone = [row for row in left if fails(row, name)]
                left = [row for row in left if not fails(row, name)]
                own = [row for row in rows if row[0] == part and fails(row, name)]
                only = [row for row in own if sum(row[2:5]) == 1]
                removed.setdefault((part, name), []).append(len(gone))
                row = found[part, order, step]
                counts = (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost)
                assert counts == (len(left), len(gone), len(own) - len(gone), len(only), sum(bool(x[5]) for x in gone))
    assert all(row.shapley == sum(removed[part, order[step - 1]]) for (part, order, step), row in found.items())
    no_flags = empty.select(F.lit("").alias("part"), "doc_id", F.lit(True).alias("X"))
    assert filter_audit.audit_filters(no_flags, ["X"]).count() == 0


def test_text_checks_and_repeats(spark):
    # Made-up texts, each failing some checks.
    texts = {
        1: ("w1 " * 250, "B"), 2: (" ".join(f"w{k}" for k in range(250)), ""), 3: ("A" * 9 + " b" * 200, "BC"), 4: ("a|b", "AD"), 5: (None, "A"),
        6: ("", "AE"), 7: ("a|b", "ADE"), 8: ("  x\u000b ", "A"), 9: ("ÉÉ " + " ".join(f"v{k}" for k in range(199)), ""),
    }
    rows = spark.createDataFrame([(k, text) for k, (text, _) in texts.items()], "doc_id long, text string")
    checked = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("key"), *[x.alias(n) for n, x in filter_audit.text_checks(F.col("text")).items()])
    found = {row.doc_id: "".join(n for n in "ABCDE" if row[n]) for row in filter_audit.with_repeats(checked, "key", "E").collect()}
    assert found == {k: fails for k, (_, fails) in texts.items()}


def test_filter_interactions_of_all_documents(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        documents = jobs.table(spark, folder, "documents")
        rows = jobs.filter_interactions(spark, folder).collect()
        sizes = dict(documents.groupBy(F.coalesce("source", F.lit("")).alias("part")).count().collect())
        assert len(rows) == 600 * len(sizes)
        assert all(row.kept + row.removed == sizes[row.part] for row in rows if row.step == 1)


def slow_runs(text, longest):
    words, word = [], ""
    for c in (text or "") + " ":
        c = c.lower() if "A" <= c <= "Z" else c
        if c.isascii() and not c.isdigit() and not c.islower():
            words += [word] if word else []
            word = ""
        else:
            word += c
    return len(words), [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def test_runs_of_words():
    rng = random.Random(23)
    for text in ["", "\x00", "ÉA-b9  c", *["".join(rng.choices("aB9 .\né　\U0001f642", k=40)) for _ in range(200)]]:
        for longest in (1, 3):
            assert target_resampling.word_runs(text, longest) == slow_runs(text, longest)


def test_draws_by_gain_match_brute_force(spark, odd, odd_rows, empty):
    from collections import Counter
    from hashlib import sha256
    from math import floor, log
    from zlib import crc32

    rng = random.Random(24)
    rows = [*odd_rows, *[(100 + k, " ".join(rng.choices(["tree", "leaf", "Root", "zz", "qq"], k=rng.randint(15, 40))), None, None, None, None, None) for k in range(120)]]
    documents, target = spark.createDataFrame(rows, odd.schema), ["tree leaf tree", None, "Leaf bark"]
    for longest in (1, 2):
        bucket = lambda text: [crc32(run.encode()) % 500 for run in slow_runs(text, longest)[1]]
        raw, wanted = (Counter(b for text in texts for b in bucket(text)) for texts in ([row[1] for row in rows], target))
        s, t = raw.total() + 500, wanted.total() + 500
        gain = {b: floor(1000 * log((wanted[b] + 1) * s / ((raw[b] + 1) * t))) for b in raw}
        scored = []
        for row in rows:
            h = int(sha256(f"7:{'' if row[0] is None else row[0]}".encode()).hexdigest()[:8], 16)
            weight = sum(gain[b] for b in bucket(row[1]))
            scored.append([row[0], len(bucket(row[1])), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None, slow_runs(row[1], 1)[0]])
        able = sorted((row for row in scored if row[5] >= 20), key=lambda row: (-row[3], row[0]))
        for rank, row in enumerate(able[: 30 * len(able) // 100], 1):
            row[4] = rank
        targets = spark.createDataFrame([(text,) for text in target], "text string")
        found = target_resampling.resample_to_target(documents, targets, seed=7, percent=30, longest=longest, buckets=500)
        key = lambda row: tuple((x is not None, x) for x in row)
        assert sorted(map(tuple, found.collect()), key=key) == sorted((tuple(row[:5]) for row in scored), key=key)
    assert target_resampling.resample_to_target(empty, targets, seed=7, percent=30).count() == 0


def test_parts_of_texts_give_the_same_ids(spark, odd, odd_rows, empty):
    from pathlib import Path

    path = jobs.tokenizer_path(jobs.RANKS_FILE)
    plain = chunked_bpe.encoding(Path(path).read_text(), chunked_bpe.PATTERN)
    rng = random.Random(25)
    pieces = [" ", "  ", "\n", "\t", "a", "Bc", "é", "'s", "'re", "'", "'l", "1", "..", "\x1f", " ", "　", "一丁", "\U0001f642", "x y ", "wwwwwwww"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 200))) for _ in range(400)]
    texts += ["x" * 700, "a " + "x" * 300 + " b c d" * 40, " " * 333 + "a", "ab " * 150 + " " * 90 + "cd " * 50]
    rows = [*[(row[0], row[1]) for row in odd_rows], *enumerate(texts, 100), (100, texts[0]), (500, texts[-1]), (None, texts[-1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = chunked_bpe.encode_texts(documents, path, chunk_chars=50, overlap_chars=12)
    found = chunked_bpe.decode_texts(encoded, path).collect()
    key = lambda row: (row[0] is not None, row[0], row[1])
    wanted = sorted(((k, plain.encode_ordinary(text or ""), (text or "").encode()) for k, text in rows), key=key)
    assert sorted(((row.doc_id, row.ids, bytes(row.octets)) for row in found), key=key) == wanted
    parts = chunked_bpe.stitched_parts(documents.where("length(text) > 50").withColumn("text_key", F.sha2("text", 256)), chunked_bpe.PATTERN, 50, 12)
    assert parts.count() > 1000
    assert chunked_bpe.encode_texts(empty, path).count() == 0


def test_multilingual_checksums(spark, small_folder):
    texts = dict(jobs.table(spark, small_folder, "documents").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect())
    assert {row.doc_id: row.decoded_sha256 for row in jobs.multilingual_tokens(spark, small_folder).collect()} == texts
