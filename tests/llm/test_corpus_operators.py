"""Corpus operators against plain Python statements of their results, on small made-up rows with odd ones among them."""

import collections
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import exact_copies, licenses, mixture, near_copies, neighbours, personal_data, segmentation, shards
from tideline.llm.shingles import shingle_sets, super_minhash

SCHEMA = "doc_id long, text string, source string, block int, row string"


def made_up_documents():
    """Copies, near copies, null, empty and blank texts, a long text, a missing source, and columns with common names."""
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One two", "one TWO", "ÄB äb", "äb äb"]
    for _ in range(12):
        base = random.choice(words, 120).tolist()
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 5):
            changed = list(base)
            for at in random.integers(0, len(base), edits):
                changed[at] = "edited"
            texts.append("  ".join(changed).upper())
    texts.append(" ".join(random.choice(words, 60_000)))
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies_name_the_largest_id(docs):
    groups = collections.defaultdict(list)
    for i, text, *_ in made_up_documents():
        groups[ascii_lower(text)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_copies.copy_groups(docs).collect()} == want
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_near_copies_equal_all_pairs_on_full_sets(docs):
    rows = made_up_documents()
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    smallest = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if x == high else x for x in smallest]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: (len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)}


def test_near_copies_are_linked_where_neither_is_the_smallest_of_a_bucket(spark):
    # Made-up edits of one text.  Only the last two documents overlap in 85%; the others share buckets with both.  In this
    # wording the last two agree in the low bytes of all slots of a band whose keys differ, ahead of the bands they share.
    def edited(name, places):
        return " ".join(f"{name}{i}" if i in places else f"3437w{i}" for i in range(400))

    texts = [edited(f"x{k}_", set(range(5 + k % 31, 400, 41))) for k in range(90)] + [
        edited("a", set()), edited("b", {40, 120, 200, 280, 360})]
    rows = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id >= 90} == {90: 90, 91: 90}


def test_sketches_rule_out_no_link():
    random, words = np.random.default_rng(2), [f"v{i}" for i in range(3000)]
    texts = []
    for size in (6, 40, 300, 3000):
        for edits in (0, 1, 2, 4, 9, 20, 90):
            text = words[:size]
            for at in random.integers(0, size, edits):
                text[at] = f"e{random.integers(1 << 40)}"
            texts.append(" ".join(text))
    columns = near_copies._signatures({"doc_id": list(range(len(texts))), "text": texts})
    sketches = [s[: 8 * near_copies.BANDS] for s in columns["sketch"]]
    assert [np.frombuffer(s, np.int64).tolist() for s in sketches] == columns["bands"]
    # All take part as if they shared their first band.
    rows = [{"node": i, "group": i, "block": 0, "n_shingles": n, "sketch": bytes(len(sketches[i])) + s[len(sketches[i]):]}
            for i, (n, s) in enumerate(zip(columns["n_shingles"], columns["sketch"]))]
    hashes, offsets = shingle_sets(texts)
    sets = [hashes[a:b] for a, b in zip(offsets, offsets[1:])]
    for percent in (50, 80, 85):
        links = {(i, j) for j in range(len(sets)) for i in range(j) if near_copies._similar(sets[i], sets[j], percent)}
        possible = set(near_copies._possible_pairs(rows, 0, 0, 0, percent))
        assert links and links <= possible and len(possible) < len(sets) * (len(sets) - 1) / 2


def test_signatures_estimate_similarity():
    words = [f"v{i}" for i in range(1200)]
    texts = [" ".join(words[:1000]), " ".join(words[200:])]
    hashes, offsets = shingle_sets(texts)
    left, right = (set(hashes[offsets[i]: offsets[i + 1]].tolist()) for i in (0, 1))
    same = np.mean(np.equal(*super_minhash(hashes, offsets, 251)))
    assert abs(same - len(left & right) / len(left | right)) < 0.12


def test_shards_are_even_gapless_and_mixed(docs):
    rows = shards.assign_shards(docs, 5, seed=3).collect()
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    sizes = [len(v) for v in by_shard.values()]
    assert len(by_shard) == 5 and max(sizes) - min(sizes) <= 1 and sum(sizes) == len(made_up_documents())
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    share = [sum(r.source == "s1" for r in v) for v in by_shard.values()]
    assert max(share) - min(share) <= 2
    again = shards.assign_shards(docs.repartition(2), 5, seed=3).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_lengths_fill_the_budget():
    lengths, counts = list(range(3, 400, 7)), [5] * 57
    total = sum(n * 5 for n in lengths)
    for budget in (0, 3, 5000, total // 2, total - 1, total + 9):
        taken = mixture.fit_lengths(lengths, counts, budget)
        spent = sum(n * k for n, k in zip(lengths, taken))
        assert all(0 <= k <= c for k, c in zip(taken, counts)) and min(budget, total) - 7 <= spent <= budget


def test_sources_reach_their_targets(spark):
    sizes = {"a": 10, "b": 100, "c": 300, None: 40}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, 1) for s, k in sizes.items() for _ in range(k))]
    out = mixture.mix_sources(spark.createDataFrame([*rows, (9999, None, "a")], "doc_id long, text string, source string"))
    sums = {r.source_size: (r.target, r.taken) for r in out.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
    # Weights 5, 2, 1, 5 for a, b, c and null: a and null stop at three times their size, and b and c share the rest 2 to 1.
    assert {k: round(t) for k, (t, _) in sums.items()} == {10: 30, 40: 120, 100: 200, 300: 100}
    assert all(abs(t - taken) < 1 for t, taken in sums.values())
    assert out.where("taken > 3 * size").count() == 0


def test_drawn_documents_reach_the_targets(spark):
    random = np.random.default_rng(8)
    rows = [(i if i % 5 else None, " ".join(["w"] * int(n)), f"s{i % 4}", i, "x") for i, n in enumerate(random.integers(0, 30, 2000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int, document string")
    drawn = mixture.draw_mixture(docs)
    words = drawn.groupBy("source").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("words"))
    targets = mixture.mix_sources(docs.withColumn("doc_id", F.col("row"))).join(docs.select(F.col("row").alias("doc_id"), "source"), "doc_id")
    targets = {r.source: r.target for r in targets.select("source", "target").distinct().collect()}
    assert drawn.columns == docs.columns and all(abs(r.words - targets[r.source]) < 1 for r in words.collect())
    assert drawn.groupBy("row").count().agg(F.max("count")).first()[0] <= 3


def test_pipeline_stages_tell_rows_with_missing_or_repeated_ids_apart(spark):
    ids = [None] * 20 + [7] * 20 + list(range(100, 120))
    rows = [(i, f"made up text {n}", "a") for n, i in enumerate(ids)]
    mixed = mixture.draw_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.text for r in mixed.collect()) == sorted(text for _, text, _ in rows)

    base = [f"w{i}" for i in range(200)]
    near = [" ".join(base), " ".join([*base[:-1], "edited"]), " ".join([*base[:-1], "changed"])]
    docs = [(5, near[0]), (9, near[1]), (None, near[2]), (9, "a unique text"), (None, "another unique text"), (None, None)]
    kept = near_copies.drop_near_copies(spark.createDataFrame(docs, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"] and {tuple(r) for r in kept.collect()} == {docs[0], *docs[3:]}


def test_personal_data_equals_plain_patterns(spark):
    # Made-up addresses and numbers; 4539578763621486 passes the card check and 4539578763621487 does not.
    texts = ["a@b.c.d@e.f x@y@z.org ..@q.w", "1.2.3.4.5.6.7.8 300.1.1.1 1.2.3", "4539578763621486 4539-5787-6362-1486 4539578763621487",
             "+1 (555) 123-4567, +1 +49 30 1234567890123456", "é account no: AB12-3456 see https://x.org/a?b=1.", None, "", "123.45.6..77.1.2.3.4" + "7" * 5000 + " 10.0.0.1",
             "0" * 5000 + ".1.1.1", "1.1.1." + "9" * 5000, "+" + "1" * 5000, "0" * 5000 + "@b.c", "4" * 5000, "1.1.1." + "0" * 5000 + "7 é"]
    finder = personal_data.PersonalDataFinder()
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda x: True, "ip": personal_data._is_ip, "card": personal_data._is_card, "phone": personal_data._is_phone}
    for text in texts:
        found = finder.spans(text or "")
        for kind, pattern in patterns.items():
            assert found[kind] == [m.span() for m in re.finditer(pattern, text or "") if valid[kind](m[0])]
    assert [texts[4][a:b] for a, b in finder.spans(texts[4])["account"] + finder.spans(texts[4])["url"]] == [
        "AB12-3456", "https://x.org/a?b=1"]
    assert finder.spans(texts[8])["ip"] == [(0, 5006)] and not finder.spans("iban: DE" + "1" * 5000)["url"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(frame).collect()
    assert len(rows) == len(texts) and all(r.n_url == r.spans.count('url') for r in rows) and {r.base_sha256 for r in rows if not r.spans} == {hashlib.sha256(b"").hexdigest()}
    assert personal_data.redact(frame.where("doc_id = 4")).first().text == "é account no: [account] see [url]."


def test_account_identifiers_in_usual_spellings():
    # Made-up identifiers; the IBANs are the standard's published examples.
    long_key = "a1b2c3d4" * 12
    wanted = {"Customer ID: 12345678.": "12345678", "API key: AB12-3456": "AB12-3456", f"İ Api Key = {long_key}": long_key,
              "IBAN: DE89 3704 0044 0532 0130 00 is ours": "DE89 3704 0044 0532 0130 00",
              "Iban GB29 NWBK 6016 1331 9268 19, thanks": "GB29 NWBK 6016 1331 9268 19",
              "IBAN ES91 2100 0418 4502 0005 1332 THIS ONE": "ES91 2100 0418 4502 0005 1332"}
    finder = personal_data.PersonalDataFinder()
    assert {text: [text[a:b] for a, b in finder.spans(text)["account"]] for text in wanted} == {t: [w] for t, w in wanted.items()}
    assert not finder.spans("IBAN: DE88 3704 0044 0532 0130 00")["account"]


def test_notices_need_the_name_of_their_licence():
    index = licenses.LicenseIndex({})
    wanted = {
        "Licensed under CC BY 4.0": {"cc-by"}, "Licensed under CC BY-SA 4.0 by all": set(), "Licensed under CC BY-NC 4.0": {"cc-by-nc"},
        "Licensed under a Creative Commons Attribution 4.0 International License": {"cc-by"},
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc"},
        "subject to the terms and conditions of the GNU General Public License version 2": {"gpl"},
        "subject to the terms of the Mozilla Public License, v. 2.0": {"mpl"},
        "Licensed under the Example License, Version 2.0": set(), "Licensed under the Apache License, Version 2.0": {"apache"}}
    assert {text: set(index.scan(licenses.words_of(text))[1]) for text in wanted} == wanted


def test_licence_phrases_and_notices(spark):
    filler = "so it goes on " * 30
    texts = [f"{filler}Mit\nLicense, {filler}the MIT-license", "general public license apache license", "license mit", None, "",
             f"{filler} licensed under CC-BY NC 4.0 {filler}", f"x LICENSE 0 ä {filler}"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows]
    assert got == [(245, 2, 120, 243, "mit", "mit"), (5, 2, 0, 3, "apache,gpl", "apache,gpl"), (2, 0, None, None, "", ""),
                   (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (247, 0, None, None, "", "cc-by-nc"),
                   (124, 0, None, None, "", "")]


def test_segmentations_are_distinct_and_spell_the_text(spark):
    texts = ["the cat sat", "  spaced   out\n\n", "漢字 and 🙂 \u0000", "", None, "x" * 300]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = segmentation.sample_segmentations(frame, samples=3, seed=1)
    seen = collections.defaultdict(set)
    for r in rows.collect():
        seen[r.doc_id].add(tuple(r.pieces))
    assert {i: len(s) for i, s in seen.items()} == {0: 3, 1: 3, 2: 3, 3: 1, 4: 1, 5: 3}
    assert all(r.text == (texts[r.doc_id] or "") for r in segmentation.decode_segmentations(rows).collect())
    again = segmentation.sample_segmentations(frame.repartition(3), samples=3, seed=1).collect()
    assert {(r.doc_id, r.sample, tuple(r.pieces)) for r in again} == {(r.doc_id, r.sample, tuple(r.pieces)) for r in rows.collect()}


def test_segmentations_follow_sampling_without_replacement():
    vocabulary = segmentation.Vocabulary.load(segmentation.default_model_file())
    draws = 6000
    rows = segmentation.segment_texts(vocabulary, list(range(draws)), ["the cat"] * draws, 3, 0)
    chance = {tuple(p.tolist()): np.exp(total) for _, _, p, total, _ in rows}
    counts = [collections.Counter(tuple(p.tolist()) for _, s, p, _, _ in rows if s == n) for n in (0, 1)]
    for way in sorted(chance, key=chance.get)[-3:]:
        second = sum(p * chance[way] / (1 - p) for other, p in chance.items() if other != way)
        assert abs(counts[0][way] / draws - chance[way]) < 0.02 and abs(counts[1][way] / draws - second) < 0.02


def test_pieces_may_lie_anywhere_in_long_runs():
    vocabulary = segmentation.Vocabulary.load(segmentation.default_model_file())
    # Made-up runs without spaces: words, Chinese text, and encoded data.
    for text in ("informationinternational" * 20, "中国人民大学的学生在北京工作" * 30, "dGhlIHF1aWNrIGJyb3duIGZveA" * 200):
        data = b" " + text.encode()
        pieces = {p for p in vocabulary.pieces if len(p) > 1}
        spanned = {cut for at in range(len(data)) for n in vocabulary.lengths
                   if at + n <= len(data) and data[at: at + n] in pieces for cut in range(at + 1, at + n)}
        units = segmentation._units(vocabulary, np.frombuffer(data, np.uint8), np.zeros(1, np.int64))
        assert not spanned & set(units.tolist())
        for _, _, drawn, total, _ in segmentation.segment_texts(vocabulary, [1, 2], [text] * 2, 2, 0):
            assert vocabulary.decode(drawn.tolist()) == text and np.isfinite(total)


def test_neighbours_find_nearly_all_and_break_ties_by_id(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] + [1.0] * 15), (1080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 600, 20))
    exact, hits = vectors.astype(float), 0
    for query, got in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores.round(9)))[:20].tolist()) & set(got))
    assert hits >= 0.9 * 20 * len(found)
    assert found[100] == [i for i in range(101, 121)]


def test_neighbours_with_repeated_ids_and_equal_scores(spark):
    """In shards that a search covers, the answer is that of comparing all rows, id by id."""
    random = np.random.default_rng(4)
    vectors = random.integers(-2, 3, size=(400, 6)).astype(float)
    vectors[0] = [2, 2, 2, 2, 2, 2]
    ids = [0 if i < 8 else i for i in range(400)]  # one id on eight rows
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors) if v.any()]
    got = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                           F.col("vec_id").isin(20, 40, 60), k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for query in (20, 40, 60):
        scores = sorted((-float(np.dot(v, vectors[query])), i) for i, v in rows if i != query)[:5]
        assert got[query] == [(i, -s) for s, i in scores]


def test_an_answer_passes_over_all_rows_of_the_asking_id():
    vectors = np.array([[9, 0], [8, 0], [7, 0], [6, 0], [5, 0], [5, 1]], np.float32)
    ids = [np.array(x) for x in ([1], [1], [1], [4], [6, 7], [2])]
    answer = neighbours._answer(neighbours.Graph(vectors).build(), ids, [{"query_id": 1, "vector": [1.0, 0.0]}], 2)
    assert answer == {"query_id": [1, 1], "vec_id": [4, 2], "score": [6.0, 5.0]}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact_copies.copy_groups(none), exact_copies.drop_copies(none), near_copies.near_copy_groups(none),
                   shards.assign_shards(none, 4), mixture.mix_sources(none), personal_data.find_personal_data(none),
                   licenses.scan_licenses(none), segmentation.sample_segmentations(none),
                   neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0


def test_graph_finds_neighbours_when_upper_levels_take_several_batches():
    random = np.random.default_rng(3)
    centres = random.normal(size=(60, 24))
    vectors = (centres[random.integers(0, 60, 9_000)] + 0.4 * random.normal(size=(9_000, 24))).astype(np.float32)
    graph = neighbours.Graph(vectors).build()
    assert graph.sizes[1] > neighbours.BATCH
    asked = vectors[:200]
    found, _ = graph.search(asked, neighbours.SEARCH_BEAM)
    nearest = np.argsort(-(asked @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(np.intersect1d(f, n)) / 20 for f, n in zip(found, nearest)]) >= 0.9


def test_recall_in_the_largest_shard():
    vectors = np.random.default_rng(9).standard_normal((neighbours.SHARD_VECTORS, 64)).astype(np.float32)
    graph = neighbours.Graph(vectors).build()
    found, _ = graph.search(vectors[:200], neighbours.SEARCH_BEAM)
    scores = vectors[:200] @ vectors.T
    scores[np.arange(200), np.arange(200)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([np.isin(want, got).mean() for want, got in zip(best, found)]) >= 0.9
