"""Secrets, fingerprints, licences, toxicity and address filters against brute force and built rows."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from indexguard.llm import fingerprints, jobs, licences, secrets, toxicity, url_templates

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.select("doc_id", "text").collect()}


def random_key(alphabet, size, seed):
    return "".join(random.Random(seed).choices(alphabet, k=size))


def made_up_secrets():
    """Texts with credentials made up for the test."""
    hexa, base64 = random_key("0123456789abcdef", 40, 1), random_key(string.ascii_letters + string.digits + "+/", 60, 2)
    return [
        (1, f'é🙂 Password: "{base64}" and token = ab, secret: token = "abcdefgh"'),
        (2, f"x{hexa}x {hexa[:23]} AKIA{'A1B2' * 4} AKIA123"),
        (3, f"The key is {base64} and nothing else. donaudampfschifffahrtsgesellschaftskapitaen some/path/to/another/folder"),
        (4, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa-------------------------- 0000000000000000000000"),
        (5, None), (6, ""), (None, "api_key=api_key=abcdef"), (7, f"token={hexa}"), (7, f"token={hexa}"),
        (8, " ".join(f"token={random_key('0123456789abcdef', 32, k)}" for k in range(3000))),
    ]


def test_known_secrets_match_plain_patterns(spark, sf001, texts):
    rows = jobs.secrets_in_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = base_spans(texts[r.doc_id])
        kinds = Counter(s.split(":")[0] for s in expected)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(r.spans.split(",") if r.spans else [])
    added = sum("random" in r.spans for r in rows)
    assert added <= 0.01 * len(rows)


def test_random_strings_are_added(spark):
    docs = spark.createDataFrame(made_up_secrets(), "row long, text string")
    found = [(r.row, r.base, r.added) for r in secrets.secret_spans(docs).collect()]
    assert len(found) == docs.count()
    for row, base, added in found:
        text = row.text or ""
        assert [f"{secrets.KINDS[s.kind]}:{s.start}:{s.end}" for s in base] == base_spans(text)
        assert all(text[s.start : s.end] == s.text for s in [*base, *added])
        expected = {2: made_up_secrets()[1][1].split()[1], 3: made_up_secrets()[2][1].split()[3]}
        assert [s.text for s in added] == ([expected[row.row]] if row.row in expected else [])
    assert secrets.secret_spans(docs.limit(0)).count() == 0


def test_thousands_of_secrets_in_one_text(spark):
    """Keys made up for the test, alone, after a name, and two that one assignment covers."""
    key = lambda k: random_key(string.ascii_letters + string.digits, 40, k)
    parts = [(f"ü {key(k)} ", f"secret={key(k)} ", f"token: {key(k)}.{key(-k)} ", f"{k:030x} ")[k % 4] for k in range(6000)]
    text = "".join(parts)
    [found] = secrets.secret_spans(spark.createDataFrame([(text,)], "text string")).collect()
    assert [f"{secrets.KINDS[s.kind]}:{s.start}:{s.end}" for s in found.base] == base_spans(text)
    assert all(text[s.start : s.end] == s.text for s in [*found.base, *found.added])
    alone = {key(k) for k in range(0, 6000, 4)}
    assert {s.text for s in found.added} <= alone and len(found.added) >= 0.9 * len(alone)


@pytest.mark.parametrize(("alphabet", "size", "least"), [
    ("0123456789ABCDEF", 20, 0.9), ("0123456789ABCDEF", 32, 0.9), ("0123456789ABCDEF", 64, 0.9), ("0123456789abcdef", 22, 0.9),
    (string.ascii_uppercase + "234567", 40, 0.7), (string.ascii_lowercase, 64, 0.7), (string.digits + string.ascii_lowercase, 32, 0.7),
    (string.ascii_letters + string.digits + "+/", 32, 0.9), (string.digits, 22, 0.0),
])
def test_random_keys_of_every_encoding(spark, alphabet, size, least):
    """Keys made up for the test. Plain numbers are no keys."""
    docs = spark.createDataFrame([(f"the key {random_key(alphabet, size, k)} is made up",) for k in range(200)], "text string")
    found = sum(bool(r.base or r.added) for r in secrets.secret_spans(docs).collect()) / 200
    assert found >= least if least else found <= 0.02


def test_fingerprints_of_versions_and_how_many_are_near(spark, texts):
    """Rows that repeat an id or a text, null and empty ones and copies with one more word, against brute force."""
    own = [(i, t) for i, t in sorted(texts.items())[:60]]
    own += [(own[0][0], own[0][1]), (own[1][0], "another text"), (50, None), (100, ""), (None, "no id")]
    own += [(1000 + 50 * k, f"{own[2][1]} more{k}") for k in range(5)]
    rows = [(k, (k + 1) % len(own), i, t, f"{t or ''} edited") for k, (i, t) in enumerate(own)]
    docs = spark.createDataFrame(rows, "row long, next_row long, doc_id long, text string, edited string")
    found = fingerprints.compared_versions(docs, F.col("doc_id") % 50 == 0).collect()
    prints = {r.row: r.fingerprint for r in fingerprints.simhash(docs, ["row"]).collect()}
    differ = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    expected = []
    for row, following, i, t, edited in rows:
        near = sum(differ(prints[row], other) <= 3 for other in prints.values()) if i is not None and i % 50 == 0 else None
        expected.append((i, len(t or ""), hashlib.sha256(edited.encode()).hexdigest(), prints[row],
                         1 - differ(prints[row], prints[following]) / 64, near))
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    got = [(r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint, r.near_next, r.near_documents) for r in found]
    assert sorted(got, key=key) == sorted(expected, key=key)
    assert max(r.near_documents or 0 for r in found) > 1
    assert fingerprints.compared_versions(docs.limit(0), F.col("doc_id") % 50 == 0).count() == 0


def test_block_tables_find_all_within_the_radius(spark):
    rng = random.Random(3)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    stored = [rng.getrandbits(64) for _ in range(200)]
    for x in stored[:50]:
        for bits in (1, 3, 4):
            stored.append(x ^ sum(1 << b for b in rng.sample(range(64), bits)))
    table = spark.createDataFrame([(signed(x),) for x in [*stored, *stored[:20]]] + [(None,)], "fingerprint long")
    queries = spark.createDataFrame([(signed(x),) for x in stored[:60]], "fingerprint long")
    found = {(r.query, r.fingerprint, r.distance) for r in fingerprints.within_radius(queries, table).collect()}
    expected = {(signed(a), signed(b), (a ^ b).bit_count()) for a in stored[:60] for b in stored if (a ^ b).bit_count() <= 3}
    assert found == expected
    with pytest.raises(ValueError):
        fingerprints.within_radius(queries, table, radius=6)


def test_licence_notices(spark, sf001, texts):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    for r in jobs.licences_in_documents(spark, sf001).collect():
        assert r.licences == sorted({notices[line] for line in texts[r.doc_id].split("\n") if line in notices})


def test_licence_texts_in_other_spelling(spark):
    mit = licences.KNOWN["MIT"][0]
    rewritten = "THE MIT LICENCE\n".replace("THE ", "") + "\nCopyright (c) 2031 Some Body\n\n" + mit.split("\n\n", 1)[1].upper().replace("\n", "\n  ")
    rows = [
        (1, rewritten), (2, "intro\n\n" + licences.ISC_TEXT.replace("\n", " ") + "\n\nend"), (3, mit + " extra"),
        (4, None), (5, ""), (None, "Licenced under the MIT licence!"), (6, "x"), (6, "Licensed under CC BY 4.0"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.whole, r.licences) for r in licences.licence_finds(docs).collect()}
    assert found == {
        1: ("MIT", ["MIT"]), 2: (None, ["ISC"]), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []),
        None: ("MIT", ["MIT"]), 6: ("CC-BY-4.0", ["CC-BY-4.0"]),
    }
    assert licences.licence_finds(docs.limit(0)).count() == 0


def test_complete_licences(spark):
    header = """# Copyright 2020 Someone\n\nLicensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n
    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by law, this one differs."""
    bsd = "\n\n".join((licences.BSD_GRANT, licences.BSD_SOURCE, licences.BSD_BINARY, licences.BSD_WARRANTY))
    whole = {"BSD-2-Clause": "Copyright (c) 2020, Someone\nAll rights reserved.\n\n" + bsd,
             "ISC": f"ISC License\n\nCopyright (c) 2020 Someone\n\n{licences.ISC_TEXT}\n\n{licences.ISC_WARRANTY}"}
    folder = Path(licences.__file__).parent / "licence_texts"
    whole |= {name: (folder / f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")}
    docs = spark.createDataFrame([*whole.items(), ("header", header)], "doc_id string, text string")
    found = {r.doc_id: r for r in licences.licence_finds(docs).collect()}
    assert {name: found[name].whole for name in whole} == {name: name for name in whole}
    assert found["header"].licences == ["Apache-2.0"]


def test_toxicity_on_held_out_labels(spark, sf001, texts):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = jobs.document_toxicity(spark, sf001).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    held_out = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    caught = sum(p and t for p, t in held_out)
    assert caught >= 0.95 * sum(p for p, _ in held_out) and caught >= 0.5 * sum(t for _, t in held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_toxic_texts_in_other_languages_are_found(spark, data_root):
    """By words that only the labels tell."""
    folder = f"{data_root}/sf0.1"
    other = spark.read.parquet(f"{folder}/documents.parquet").where("lang != 'en'").select("doc_id")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where("toxic is not null")
    rows = jobs.document_toxicity(spark, folder).where("held_out").join(other, "doc_id").join(labels, "doc_id").collect()
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught >= 0.8 * sum(r.toxic for r in rows) and caught >= 0.9 * sum(r.predicted for r in rows)


@pytest.mark.parametrize(("clause", "kind"), [
    ("you are an idiot", "T"), ("what an idiot he is", "T"), ("the idiot box was on", "I"), ("i will kill you", "X"),
    ("how to kill time", "H"), ("you are not stupid", "n"), ("she said you are an idiot", "q"), ("a fine day", None),
    ("du bist ein trottel", "T"), ("", None),
])
def test_clause_grammar(clause, kind):
    assert toxicity.clause_kind(clause) == kind


def test_learnt_insults_pass_the_grammar(spark):
    """Made-up insults: two of them weigh more than one, and less when negated or reported."""
    words = frozenset(["grumbold", "snarfel"])
    said = ["du grumbold snarfel", "ein grumbold hier. noch ein snarfel", "ein grumbold", "du bist kein grumbold", "sie sagte grumbold, snarfel", "nichts"]
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    rows = toxicity.toxicity(docs, {**toxicity.PRIORS, toxicity.NO_CLAUSE: 0.02}, words=words).orderBy("doc_id").collect()
    assert [r.clauses for r in rows] == ["W", "wwW", "w", "n", "q", ""]
    assert [r.predicted for r in rows] == [1, 1, 0, 0, 0, 0]


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "Nice. You idiot! IDIOTIC idiots-like"), (2, None), (3, ""), (None, "x" * 100_000), (1, "You idiot")],
        "doc_id long, text string",
    )
    unlabelled = toxicity.labelled_sample(docs, spark.createDataFrame([(9, None)], "doc_id long, toxic long"))
    assert toxicity.learn_words(unlabelled) == frozenset()
    weights = toxicity.learn_weights(unlabelled)
    assert weights == {**toxicity.PRIORS, toxicity.NO_CLAUSE: toxicity.PRIOR_NO_CLAUSE}
    rows = toxicity.toxicity(docs, weights).collect()
    assert len(rows) == 5 and sorted(r.predicted for r in rows) == [0, 0, 0, 1, 1]
    assert toxicity.toxicity(docs.limit(0), weights).count() == 0


def plain_verdict(url):
    """The host, path and rule by reading the address with the standard library."""
    if url is None or "://" not in url:
        return "", "", None
    parts = urlsplit(url)
    host, path = parts.netloc.lower(), parts.path
    fitting = [r for r in url_templates.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fitting, key=lambda r: len(r.text), default=None)


def test_address_rules(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    rows = jobs.page_verdicts(spark, sf001).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule = plain_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule.text if rule else None)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")


def test_templates_learn_from_rules(spark):
    rules = (url_templates.Rule("block", "a.com", "/shop/1"), url_templates.Rule("allow", "a.com", "/news/1"))
    urls = [f"http://A.com/{part}/{k}{k}?q=/x" for part in ("shop", "news") for k in range(1, 60)]
    urls += [None, "no address", "http://b.com", "http://b.com/shop/7", "ftp://a.com#x/y", "http://a.com/1/2/3/4/5/6", urls[0]]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    rows = {r.page_id: r for r in url_templates.judged_pages(pages, rules).collect()}
    assert len(rows) == len(urls)
    for k, url in enumerate(urls):
        if url and "/shop/" in url:
            assert rows[k].verdict == "block", url
        elif url and "/news/" in url:
            assert rows[k].verdict == "allow", url
    assert (rows[118].host, rows[119].host, rows[120].path, rows[122].host) == ("", "", "", "a.com")
    assert url_templates.judged_pages(pages.limit(0), rules).count() == 0
    assert url_templates.judged_pages(pages, ()).where(F.col("verdict") != "allow").count() == 0
