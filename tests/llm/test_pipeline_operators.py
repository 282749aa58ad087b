"""The operators of the corpus pipeline against brute force, round trips and held-out accuracy."""

import array
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from indexguard.llm import exact_copies, jobs, languages, mixing, near_copies, packing

ODD_DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, kept boolean, row int"


def odd_docs(spark):
    """Nulls, repeats, ties, empty and very long texts, and columns named like the operators' own."""
    long = " ".join(f"word{i % 977} and" for i in range(60_000))
    rows = [
        (1, "one two three four five six", "en", "a", 1, "x", True, 1),
        (1, "one two three four five six", "en", "a", 1, "x", True, 1),
        (2, "one two three four five six", "en", None, 1, None, None, None),
        (None, "one two three four five six", "en", "b", None, None, None, None),
        (None, None, None, None, None, None, None, None),
        (3, None, None, "b", None, "y", False, 2),
        (4, "", "en", "b", 0, "y", False, 2),
        (5, "12345 !!! ...", None, "c", 13, "y", False, 2),
        (6, long, "en", "c", len(long), "y", False, 2),
        (7, long + " end", "en", "c", len(long), "y", False, 2),
        (8, "le chat et la souris sont dans la maison", "fr", "a", 1, "x", True, 1),
    ]
    return spark.createDataFrame(rows, ODD_DOCS)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def test_exact_copies_match_grouping_by_text(spark, sf001, texts):
    by_text = defaultdict(list)
    for i, text in texts.items():
        by_text[text].append(i)
    rows = jobs.exact_duplicates(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = by_text[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_exact_copies_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = exact_copies.copy_groups(docs).collect()
    sizes = Counter((r.row.text or "") for r in rows)
    assert len(rows) == docs.count() and all(r.group_size == sizes[r.row.text or ""] for r in rows)
    assert Counter((r.row.text or "") for r in rows if r.kept) == Counter(set(sizes))
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(sizes)
    assert exact_copies.without_copies(docs.limit(0)).count() == 0
    lower = exact_copies.copy_groups(docs, normalise=F.upper, keep_largest=False).where("kept and row.text like 'one%'")
    assert [r.keep_id for r in lower.collect()] == [1]


def test_a_text_in_a_third_of_the_rows(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise(F.col("id").cast("string")).alias("text")
    )
    rows = exact_copies.copy_groups(docs).where("group_size > 1 or not kept").collect()
    assert len(rows) == 1000 and {r.keep_id for r in rows} == {2997} and sum(r.kept for r in rows) == 1


def check_packing(pieces, ids_of, length):
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(whole) == set(ids_of)
    for doc_id, own in whole.items():
        own.sort(key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids_of[doc_id]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert all(p.doc_tokens == len(ids_of[doc_id]) // 4 and p.length == len(p.ids) // 4 > 0 for p in own)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        used = sum(p.length for p in own)
        assert used <= length and used & (used - 1) == 0


def test_packing_returns_every_token_once(documents, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(jobs.word_tokenizer())
    ids_of = {i: array.array("I", [*plain.encode(t, add_special_tokens=False).ids, 2]).tobytes() for i, t in texts.items()}
    check_packing(packing.packed_pieces(documents, jobs.word_tokenizer()).collect(), ids_of, 4096)


def test_packing_checksums(spark, sf001, documents):
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in jobs.packed_sequences(spark, sf001).collect()}
    pieces = packing.packed_pieces(documents, jobs.word_tokenizer()).collect()
    assert sums == {(p.doc_id, p.start): zlib.crc32(p.ids) for p in pieces}


def test_word_tokenizer_equals_the_whole_text():
    from tokenizers import Tokenizer

    plain, quick = Tokenizer.from_file(jobs.word_tokenizer()), packing.WordTokenizer(jobs.word_tokenizer())
    for text in ("", "a<|endoftext|>b <|startoftext|> c <|end", "  It's  the ÉCOLE,\tΟΔΟΣ 12a b c\x1cd", "é ́x ﬁ １２ 漢字かな İstanbul don't 'S", "a b​c 🙂🙂 --x-- ﻿"):
        assert quick.ids(text) == array.array("I", plain.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_word_tokenizer_shares_words_between_cases_and_marks(monkeypatch):
    from tokenizers import Tokenizer

    plain, quick = Tokenizer.from_file(jobs.word_tokenizer()), packing.WordTokenizer(jobs.word_tokenizer())
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 6)
    texts = ("River", "river, RIVER... (river) river***", "don't, dogs' it's. 3a, ²! é, é.", "<|ENDOFTEXT|> a <|endoftext|>.", "one two three four River?")
    for text in texts * 2:
        assert quick.ids(text) == array.array("I", plain.encode(text, add_special_tokens=False).ids).tobytes(), text
    monkeypatch.undo()
    quick.known, quick.older = {}, {}
    quick.ids("River river, RIVER... river***")
    assert set(quick.known) == {b"river", b",", b"...", b"***"}


def test_packing_of_odd_rows(spark):
    docs = odd_docs(spark)
    pieces = packing.packed_pieces(docs, jobs.word_tokenizer(), windows=2, length=64).collect()
    assert {p.doc_id for p in pieces} == {None, 1, 2, 3, 4, 5, 6, 7, 8}
    assert [p.length for p in pieces if p.doc_id == 3] == [1]
    assert packing.packed_pieces(docs.limit(0), jobs.word_tokenizer()).count() == 0


def expected_targets(sizes, repeats=3):
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(repeats * sizes[s] for s in capped)
        shared = sum(w for s, w in weights.items() if s not in capped)
        targets = {s: repeats * sizes[s] if s in capped else left * w / shared for s, w in weights.items()}
        above = {s for s in sizes if s not in capped and targets[s] > repeats * sizes[s]}
        if not above:
            return targets
        capped |= above


def test_mixture_meets_its_targets(spark, sf001, texts):
    rows = jobs.source_mixture(spark, sf001).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])) and r.taken in {k * r.size for k in range(4)}
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = expected_targets(sizes)
    assert len(rows) == len(texts)
    assert all(r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] for r in rows)
    assert all(0 <= targets[s] - taken[s] <= 0.03 * targets[s] for s in sizes)
    again = {r.doc_id: r.taken for r in jobs.source_mixture(spark, sf001).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_targets_stop_at_three_times_the_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 7, None: 300, "e": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert targets == pytest.approx(expected_targets(sizes))
    assert targets["a"] == 30 and targets["d"] == 21 and sum(targets.values()) == pytest.approx(sum(sizes.values()))


def test_mixture_of_odd_rows(spark):
    docs = odd_docs(spark)
    rows = mixing.mixture(docs).collect()
    assert len(rows) == docs.select("doc_id", "source").distinct().count()
    assert all(r.taken == 0 for r in rows if not r.size)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text is null or text = ''").count() == 0
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, sf001, documents):
    truth = {r.doc_id: r.lang for r in documents.collect()}
    rows = jobs.document_languages(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in truth}
    held_out = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_languages_are_told_apart(documents):
    model = languages.fit(documents)
    longest = {r.lang: r.text for r in documents.orderBy("n_chars").where("n_chars > 3000 and n_chars < 4000").collect()}
    both = documents.sparkSession.createDataFrame([(1, longest["de"] + longest["fr"]), (2, longest["es"])], "doc_id long, text string")
    shares = {r.doc_id: r.shares for r in languages.language_shares(both, model).collect()}
    assert set(shares[1]) == {"de", "fr"} and min(shares[1].values()) > 0.35 and set(shares[2]) == {"es"}


def test_languages_of_odd_rows(spark):
    docs = odd_docs(spark)
    found = languages.language_shares(docs, languages.fit(docs)).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id in (3, 4, 5, 8)} == {3: "und", 4: "und", 5: "und", 8: "fr"}
    signs = spark.createDataFrame([(1, "½ ② ४२ _ 🙂"), (2, "½ a")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred != "und" for r in languages.language_shares(signs, languages.fit(docs)).collect()} == {1: False, 2: True}
    unknown = languages.language_shares(docs, languages.fit(docs.limit(0))).collect()
    assert len(unknown) == docs.count() and {(r.lang_pred, r.score, r.fit) for r in unknown} == {("und", 0.0, None)}


def test_fit_tells_known_languages_from_others(documents):
    """Made-up texts: three known languages in equal parts fit as well as one, random letters do not."""
    longest = {r.lang: r.text for r in documents.orderBy("n_chars").where("n_chars > 1500 and n_chars < 2500").collect() if r.lang}
    rng = random.Random(2)
    babel = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 9))) for _ in range(300))
    docs = documents.sparkSession.createDataFrame([(1, longest["de"] + longest["fr"] + longest["es"]), (2, babel)], "doc_id long, text string")
    fit = {r.doc_id: r.fit for r in languages.language_shares(docs, languages.fit(documents)).collect()}
    assert fit[1] > 3 and fit[2] < languages.LEAST_FIT


def shingle_set(text):
    """Shingles numbered by occurrence."""
    words, times = text.split(), Counter()
    found = set()
    for k in range(max(1, len(words) - 4)):
        own = tuple(words[k : k + 5])
        times[own] += 1
        found.add((own, times[own]))
    return found


def brute_force_groups(texts, least=0.8):
    """Each id's group, by comparing all pairs that share a shingle."""
    distinct = {}
    for i, text in sorted(texts.items()):
        distinct.setdefault(" ".join(text.split()), []).append(i)
    sets = [(ids, shingle_set(text)) for text, ids in distinct.items() if text]
    holders, shared = defaultdict(list), Counter()
    for k, (_, own) in enumerate(sets):
        for s in own:
            shared.update((j, k) for j in holders[s])
            holders[s].append(k)
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for (a, b), n in shared.items():
        if n / (len(sets[a][1]) + len(sets[b][1]) - n) >= least:
            root[find(b)] = find(a)
    groups = defaultdict(set)
    for k, (ids, _) in enumerate(sets):
        groups[find(k)].update(ids)
    return {i: frozenset(g) for g in groups.values() for i in g} | {i: frozenset([i]) for i, t in texts.items() if not t.strip()}


def test_near_copies_match_brute_force(spark, sf001, texts):
    rows = jobs.near_duplicates(spark, sf001).collect()
    members = defaultdict(set)
    for r in rows:
        members[r.group if r.group is not None else ("alone", r.doc_id)].add(r.doc_id)
    found = {i: frozenset(g) for g in members.values() for i in g}
    assert found == brute_force_groups(texts)
    assert all(r.keep_id == min(found[r.doc_id]) and r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_many_near_copies_of_one_text_become_one_group(spark):
    base = [f"w{k}" for k in range(400)]
    rows = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1 :])) for i in range(300)]
    rows += [(1000 + i, " ".join(f"own{i}-{k}" for k in range(300)) + " " + " ".join(base[:60])) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = Counter(r.group for r in near_copies.near_copy_groups(docs).collect())
    assert sorted(groups.values()) == [1] * 100 + [300]
    assert near_copies.without_near_copies(docs).count() == 101


def test_many_copies_that_are_near_only_to_their_original(spark):
    """Made-up texts: each copy changes seven words, so it is 0.84 like the original and 0.7 like another copy."""
    base, chance = [f"w{k}" for k in range(400)], random.Random(5)
    rows = [(0, " ".join(base))]
    for i in range(1, 3001):
        changed = {20 * k + chance.randrange(10) for k in chance.sample(range(1, 19), 7)}
        rows.append((i, " ".join(f"x{i}-{k}" if k in changed else w for k, w in enumerate(base))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    groups = Counter(r.group for r in near_copies.near_copy_groups(docs).collect())
    assert list(groups.values()) == [3001]


def test_texts_of_a_crowded_sketch_all_meet(spark):
    """Made-up pairs of near copies among many texts that share only a passage."""
    passage = [f"p{k}" for k in range(300)]
    rows = []
    for i in range(700):
        own = [f"own{i}-{k}" for k in range(100)]
        rows += [(2 * i, " ".join(passage + own)), (2 * i + 1, " ".join(passage + own[:60] + [f"new{i}-{k}" for k in range(40)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    groups = defaultdict(set)
    for r in near_copies.near_copy_groups(docs).collect():
        groups[r.group].add(r.doc_id)
    assert sorted(map(sorted, groups.values())) == [[2 * i, 2 * i + 1] for i in range(700)]


def test_near_copies_of_odd_rows(spark):
    docs = odd_docs(spark)
    left = near_copies.without_near_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == {1: 2, None: 2, 3: 1, 4: 1, 5: 1, 6: 1, 8: 1}
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0
    one = "one two three four five six"
    shared_id = spark.createDataFrame([(1, one), (2, one), (2, "another text under that id"), (3, one)], "doc_id long, text string")
    assert sorted(r.doc_id for r in near_copies.without_near_copies(shared_id).collect()) == [1, 2, 2]


def test_few_links_per_text_of_a_large_group(spark):
    """Made-up texts: 2000 copies of one text with a word changed in each."""
    base = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join(base[: i % 300] + [f"x{i}"] + base[i % 300 + 1 :])) for i in range(2000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.xxhash64("text"))
    members = near_copies.sketch_members(near_copies.sketched_texts(texts, near_copies.SKETCHES).checkpoint())
    links = near_copies.link_blocks(texts, near_copies.dealt_blocks(members), near_copies.SIMILARITY)
    assert links.count() < 4 * len(rows)
