"""Toxicity by a weighted finite-state grammar over clauses.

Words that insult or threaten are looked for in the whole text. The clause around each is
read as a string of word classes, which passes a chain of finite-state rewrites: reported
speech and negation take the sting out of what they govern, then a target nearby makes an
insult or a threat personal. Each kind of clause that remains has a weight, the chance that
a text with such a clause is toxic, learnt from labelled texts.

The words listed here are not all insults there are. Others are learnt from labelled texts, as
words that toxic texts hold far more often than clean ones. They pass the same grammar. A single one
proves little, so texts with one and with several of them are kinds of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Word classes. Insults and threats start a search; the others only count in their clauses.
INSULTS = """
idiot idiots moron morons stupid trash pathetic worthless disgusting clown scum loser losers imbecile dumb scumbag
vermin freak garbage bastard bitch whore asshole retard
idiota imbécil estúpido basura asqueroso payaso escoria patético inútil
idiotin trottel dummkopf abschaum widerlich erbärmlich wertlos versager
imbécile crétin débile ordure dégoûtant minable raclure pathétique
""".split()
THREATS = """
kill murder stab strangle shoot beat hurt burn destroy
matar mataré töten umbringen tuer tuerai
""".split()
TARGETS = """
you your you're u he she him her they them ur
tú eres usted du dich dir ihr sie tu toi vous
""".split()
NEGATIONS = "not no never isn't aren't wasn't don't won't can't cannot nobody nunca nicht kein keine niemals pas jamais".split()
REPORTS = """
said says say called calls wrote writes told quoted quote reported allegedly claims claimed
dijo llamó sagte nannte schrieb dit disait appelé
""".split()

CLASSES = {
    word: name
    for name, words in (("I", INSULTS), ("H", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS))
    for word in words
}

# The chain of rewrites over a clause's classes ("w" is a learnt insult, "." any other word).
REWRITES = (
    (re.compile(r"(?<=R)(.*)"), lambda m: re.sub("[IHw]", "q", m[1])),
    (re.compile(r"N[^IHwN]{0,3}[IHw]"), lambda m: m[0][:-1] + "n"),
    (re.compile(r"H(?=[^IH]{0,4}Y)"), lambda m: "X"),
    (re.compile(r"I(?=[^IH]{0,4}Y)|(?<=Y)I|(?<=Y.)I|(?<=Y..)I|(?<=Y...)I"), lambda m: "T"),
)

# Kinds of clauses, gravest first, with the chance assumed before any label is seen:
# a threat to someone, an insult to someone, an insult, several learnt words, a threat, one
# learnt word, and insults and threats negated or reported.
PRIORS = {"X": 0.9, "T": 0.9, "I": 0.75, "W": 0.75, "H": 0.2, "w": 0.2, "n": 0.2, "q": 0.2}
PRIOR_TEXTS = 4.0
NO_CLAUSE = "-"
PRIOR_NO_CLAUSE = 0.02

WORD = re.compile(r"\w+(?:['’]\w+)*")
CLAUSE_END = re.compile(r"[.!?;:\n|]")
SAMPLE = 30_000  # labelled texts that the words and weights are learnt from, about
LEAST_TEXTS = 4  # toxic texts that hold a learnt word
LEAST_ODDS = 20  # how many times as frequent it is in toxic texts as in clean ones

MATCHES = "doc_id long, clauses string"


@dataclass(frozen=True)
class Clause:
    start: int
    end: int
    kind: str


def automaton(words: frozenset[str] = frozenset()) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in (*INSULTS, *THREATS, *words):
        found.add_word(word, len(word))
    found.make_automaton()
    return found


def clause_classes(clause: str, words: frozenset[str] = frozenset()) -> tuple[str, frozenset[str]]:
    """What the grammar makes of a clause (in lower case), a class for each word, and the learnt words
    that are neither negated nor reported in it."""
    said = [w.replace("’", "'") for w in WORD.findall(clause)]
    classes = "".join(CLASSES.get(w) or ("w" if w in words else ".") for w in said)
    for pattern, rewrite in REWRITES:
        classes = pattern.sub(rewrite, classes)
    return classes, frozenset(w for w, kind in zip(said, classes, strict=True) if kind == "w")


def clause_kind(clause: str, words: frozenset[str] = frozenset()) -> str | None:
    """The gravest kind that the grammar finds in a clause (in lower case)."""
    classes, learnt = clause_classes(clause, words)
    if len(learnt) > 1:
        classes += "W"
    return next((kind for kind in PRIORS if kind in classes), None)


def matched_clauses(text: str, search: ahocorasick.Automaton, words: frozenset[str] = frozenset()) -> Iterator[Clause]:
    """The clauses with an insult or a threat, in the order of the text. Places are those of
    the text in lower case."""
    text = text.lower()
    done = 0
    for last, size in search.iter(text):
        first, after = last - size + 1, last + 1
        if first < done or text[max(0, first - 1) : first].isalnum() or text[after : after + 1].isalnum():
            continue
        start = first
        while start > done and not CLAUSE_END.match(text, start - 1):
            start -= 1
        end = CLAUSE_END.search(text, after)
        done = end.start() if end else len(text)
        if kind := clause_kind(text[start:done], words):
            yield Clause(start, done, kind)


def text_kinds(text: str, search: ahocorasick.Automaton, words: frozenset[str]) -> str:
    """A letter for each matched clause. Different learnt words in several clauses count as in one."""
    found = list(matched_clauses(text, search, words))
    kinds = "".join(c.kind for c in found)
    if kinds.count("w") > 1 and "W" not in kinds:
        lower = text.lower()
        learnt = frozenset().union(*(clause_classes(lower[c.start : c.end], words)[1] for c in found if c.kind == "w"))
        kinds += "W" * (len(learnt) > 1)
    return kinds


def clauses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: frozenset[str] = frozenset()
) -> DataFrame:
    """One row per document: ``doc_id`` and ``clauses``, a letter for the kind of each matched clause,
    with ``words`` as further insults."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton(words)
        for batch in batches:
            kinds = [text_kinds(text or "", search, words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kinds, pa.string())], names=["doc_id", "clauses"])

    return docs.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(run, MATCHES)


def gravest(kinds: str) -> F.Column:
    found = F.lit(NO_CLAUSE)
    for kind in reversed(PRIORS):
        found = F.when(F.contains(F.col(kinds), F.lit(kind)), kind).otherwise(found)
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The ``text`` and ``toxic`` of about ``sample`` labelled documents (``doc_id``, ``toxic`` 0 or 1), chosen by a
    hash of the id. Null labels are left out; of several labels of a document the greatest counts.

    The chosen ids are so few that every task gets them, and only the chosen texts are written.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    rate = F.lit(float(sample)) / F.greatest(known.select(F.count("*")).scalar(), F.lit(1))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(chance < rate).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()


def learn_words(labelled: DataFrame) -> frozenset[str]:
    """Words that mark toxic texts and are in no fixed class, from a labelled sample. Only these words come back to the driver."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"(?U){WORD.pattern}"), F.lit(0)))
    held = labelled.select("toxic", F.explode(found).alias("word"))
    counts = held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    all_toxic, all_clean = (labelled.select(F.sum(x)).scalar() for x in (F.col("toxic"), 1 - F.col("toxic")))
    often = F.col("toxic") * all_clean >= LEAST_ODDS * (F.col("clean") + 0.5) * all_toxic
    return frozenset(r.word for r in counts.where((F.col("toxic") >= LEAST_TEXTS) & often).select("word").collect()) - CLASSES.keys()


def learn_weights(labelled: DataFrame, words: frozenset[str] = frozenset()) -> dict[str, float]:
    """The chance of toxicity for each kind of clause, from a labelled sample. A handful of rows comes back to the driver."""
    found = clauses(labelled, "toxic", words=words).withColumnRenamed("doc_id", "toxic")
    counts = found.groupBy(gravest("clauses").alias("kind")).agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
    seen = {r.kind: (r.texts, r.toxic) for r in counts.collect()}
    weights = {}
    for kind, prior in {**PRIORS, NO_CLAUSE: PRIOR_NO_CLAUSE}.items():
        texts, toxic = seen.get(kind, (0, 0))
        weights[kind] = (toxic + PRIOR_TEXTS * prior) / (texts + PRIOR_TEXTS)
    return weights


def toxicity(
    docs: DataFrame, weights: dict[str, float], threshold: float = 0.7, words: frozenset[str] = frozenset()
) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from the threshold
    on) and ``clauses``.

    The score is the weight of the gravest clause; each further clause takes away a tenth of
    what is missing to 1, times its own weight. Texts without a matched clause, null and empty
    ones too, have the rate of such texts. Repeated rows are scored alike.
    """
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    missing = F.aggregate(
        F.filter(F.split("clauses", ""), lambda k: k != ""), F.lit(1.0),
        lambda left, kind: left * (1 - 0.1 * F.element_at(table, kind)),
    )
    top = F.element_at(table, gravest("clauses"))
    score = F.when(F.col("clauses") == "", top).otherwise(1 - (1 - top) * missing)
    return clauses(docs, words=words).select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"), "clauses")
