"""Language identification for texts that may mix languages.

Each language has a distribution of letter trigrams (hashed to a fixed number of bins). A
text is cut into short segments; expectation-maximisation estimates what share of them each
language wrote, and the set of languages is the one whose likelihood, less a penalty for
each language in it, is greatest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 15
SEGMENT = 32  # trigrams in a segment
ROUNDS = 12  # of expectation-maximisation
PENALTY = 3.0  # in log-likelihood, for each further language and doubling of the segments
SMOOTHING = 0.5
SAMPLE_PER_LANGUAGE = 3000
SLICE = 1 << 20  # characters handled at once
UNDETERMINED = "und"

LEAST_FIT = 0.0  # of a text in known languages; see language_shares
PREDICTIONS = "doc_id long, lang_pred string, score double, shares map<string,double>, fit double"


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[b, k]``: of trigram bin b in language k."""

    languages: tuple[str, ...]
    log_likelihood: np.ndarray


def trigram_bins(text: str) -> np.ndarray:
    """The bins of the trigrams of a text's words; all but letters and marks is a word's end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 192)), np.uint32(32), codes)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(17)


def slices(text: str) -> Iterator[str]:
    return (text[i : i + SLICE] for i in range(0, len(text), SLICE))


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from rows (doc_id, text, lang), about ``sample_per_language`` of each language,
    chosen by a hash of the id. Rows without text or language are left out. What comes back
    to the driver is one row per language and bin that occurs.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rates = known.groupBy("lang").agg((F.lit(float(sample_per_language)) / F.count("*")).alias("rate"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1_000_000
    # One row per language, as few as the model has columns.
    sample = known.join(F.broadcast(rates), "lang").where(chance < F.col("rate")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = counts.setdefault(lang, np.zeros(BINS, np.int64))
                for part in slices(text.as_py()):
                    own += np.bincount(trigram_bins(part), minlength=BINS)
        for lang, own in counts.items():
            bins = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bins), pa.string()), pa.array(bins.astype(np.int32)), pa.array(own[bins])],
                names=["lang", "bin", "n"],
            )

    rows = sample.mapInArrow(count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    languages = tuple(sorted(set(table.column("lang").to_pylist())))
    counts = np.full((BINS, max(1, len(languages))), SMOOTHING)
    place = {lang: k for k, lang in enumerate(languages)}
    columns = [place[lang] for lang in table.column("lang").to_pylist()]
    counts[table.column("bin").to_numpy(), columns] += table.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def segment_scores(text: str, model: LanguageModel) -> tuple[np.ndarray, int]:
    """Log-likelihood of each segment (rows) in each language (columns), and the number of trigrams."""
    found, trigrams = [], 0
    for part in slices(text):
        bins = trigram_bins(part)
        trigrams += len(bins)
        if len(bins):
            found.append(np.add.reduceat(model.log_likelihood[bins], np.arange(0, len(bins), SEGMENT), axis=0))
    return np.concatenate(found) if found else np.zeros((1, len(model.languages)), np.float32), trigrams


def proportions(scores: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once: their shares of the allowed
    languages and their log-likelihoods. Segments ``starts[d]`` and on are those of document d."""
    sizes = np.diff(np.append(starts, len(scores)))
    owner = np.repeat(np.arange(len(starts)), sizes)
    best = np.where(allowed[owner], scores, -np.inf).max(axis=1, keepdims=True)
    likelihood = np.exp(np.minimum(scores - best, 0)) * allowed[owner]
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * shares[owner]
        evidence = joint.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(joint / evidence, starts, axis=0) / sizes[:, None]
    evidence = (likelihood * shares[owner]).sum(axis=1) + 1e-300
    return shares, np.add.reduceat(np.log(evidence) + best[:, 0], starts)


def select_languages(scores: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's language shares over its best set and the log-likelihood of that: from all languages that wrote at
    least half a segment, the rarest goes as long as the penalised likelihood grows."""
    scores = scores.astype(np.float64)
    sizes = np.diff(np.append(starts, len(scores)))
    penalty = PENALTY * np.log2(sizes + 1)
    shares, _ = proportions(scores, starts, np.ones((len(starts), scores.shape[1])))
    allowed = (shares * sizes[:, None] >= 0.5) | (shares == shares.max(axis=1, keepdims=True))
    shares, fit_now = proportions(scores, starts, allowed.astype(float))
    open_ = allowed.sum(axis=1) > 1
    while open_.any():
        rarest = np.where(allowed, shares, np.inf).argmin(axis=1)
        fewer = allowed.copy()
        fewer[np.flatnonzero(open_), rarest[open_]] = False
        new_shares, new_fit = proportions(scores, starts, fewer.astype(float))
        better = open_ & (new_fit + penalty >= fit_now)
        allowed[better], shares[better], fit_now[better] = fewer[better], new_shares[better], new_fit[better]
        open_ = better & (allowed.sum(axis=1) > 1)
    return shares, fit_now


def language_shares(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` (the language with the largest share),
    ``score`` (that share), ``shares`` (of every language in its set) and ``fit``: by how much a trigram's
    log-likelihood in those languages exceeds that in random bins. It is low for texts in other
    languages and for random letters, however many languages the text mixes.

    Null texts and texts without letters are ``und`` with score 0, no shares and a null fit. So are all texts if the
    model knows no language. Texts are read whole. Ids may be null or repeated; each row is judged by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(ids: list, scores: list[np.ndarray | None], counts: list[int]) -> pa.RecordBatch:
        names = shared.value.languages
        real = [k for k, s in enumerate(scores) if s is not None]
        langs: list[str] = [UNDETERMINED] * len(ids)
        best = np.zeros(len(ids))
        maps: list[list] = [[] for _ in ids]
        fits: list[float | None] = [None] * len(ids)
        if real:
            own = [scores[k] for k in real]
            starts = np.cumsum([0, *map(len, own[:-1])])
            shares, likelihoods = select_languages(np.concatenate(own), starts)
            for k, row, likelihood in zip(real, shares, likelihoods.tolist(), strict=True):
                fits[k] = likelihood / counts[k] + float(np.log(BINS)) if counts[k] else 0.0
                top = int(row.argmax())
                langs[k], best[k] = names[top], min(1.0, row[top])
                maps[k] = [(names[j], float(row[j])) for j in np.flatnonzero(row > 0)]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(langs), pa.array(best), pa.array(maps, pa.map_(pa.string(), pa.float64())), pa.array(fits, pa.float64())],
            names=["doc_id", "lang_pred", "score", "shares", "fit"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores, counts = [], [], []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                lettered = shared.value.languages and any(map(str.isalpha, text))
                own, trigrams = segment_scores(text, shared.value) if lettered else (None, 0)
                ids.append(doc_id)
                scores.append(own)
                counts.append(trigrams)
                held += 1 + (len(own) if own is not None else 0)
                if held > 20_000:
                    yield judge(ids, scores, counts)
                    ids, scores, counts, held = [], [], [], 0
        if ids:
            yield judge(ids, scores, counts)

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(run, PREDICTIONS)


def in_sample(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is in the given part of a fixed split by the CRC of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))
