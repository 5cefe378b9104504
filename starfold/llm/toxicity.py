"""Toxicity scores from a learned lexicon, misspellings and context.

Terms and stems that mark toxic texts are learned from labelled rows and kept
in a trie. A Levenshtein automaton runs over the trie, so that one pass over a
word tells whether a term lies within a few edits of it. Words around a hit
then separate quoting a term from using it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.language import fold
from starfold.session import materialize
from starfold.sources.tables import read_table

TRAINING_ROWS = 20_000  # labelled rows that are read, at most
THRESHOLD = 0.7
CHANCE = 0.05  # of learning any term that toxic texts have no more often than clean ones
LEAST_PURITY = 0.9  # share of toxic texts, among those with the term, were both classes equal in number
PRIOR_TEXTS = 30  # texts with the next shorter stem that count towards a term's weight
STEM = range(4, 13)  # lengths of prefixes that can become terms; shorter words can as a whole
RESEMBLING = 5  # toxic texts that a word resembling a term counts for before any text has it
CONTEXT = 5  # words on either side of a hit that tell a quotation

WORD = re.compile(r"\w[\w*@$]*")
QUOTES = re.compile("[\"“”„«»‹›]")
QUOTED = "[\"“„«‹][^\"“”„«»‹›]*[\"“”»›]"
REPORTS = {"said", "says", "called", "quote", "quoted", "word", "words", "term", "slur", "insult", "wrote"}


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def edits_allowed(term: str) -> int:
    return (len(term) >= 5) + (len(term) >= 9)


class Lexicon:
    """A trie of terms with the Levenshtein automaton that runs over it.

    ``terms`` maps a term to (weight, open): an open term is a stem that any
    ending may follow, and must be spelled right. States of the automaton are
    sets of (trie node, edits so far), made when a word first needs them.
    """

    def __init__(self, terms: dict[str, tuple[float, bool]]):
        self.terms = terms
        self.edges: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.budget = [0]
        for term, (_, stem) in terms.items():
            node, edits = 0, 0 if stem else edits_allowed(term)
            self.budget[0] = max(self.budget[0], edits)
            for letter in term:
                if letter not in self.edges[node]:
                    self.edges[node][letter] = len(self.edges)
                    self.edges.append({})
                    self.ends.append(None)
                    self.budget.append(0)
                node = self.edges[node][letter]
                self.budget[node] = max(self.budget[node], edits)
            self.ends[node] = term
        self.start = self._close({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset | str] = {}

    def _close(self, state: Iterable[tuple[int, int]]) -> frozenset:
        """Add what skipping letters of a term reaches, and drop nodes out of edits."""
        todo, seen = list(state), set()
        while todo:
            node, edits = todo.pop()
            if (node, edits) not in seen and edits <= self.budget[node]:
                seen.add((node, edits))
                todo.extend((child, edits + 1) for child in self.edges[node].values())
        return frozenset(seen)

    def _step(self, state: frozenset, letter: str) -> frozenset | str:
        reached = set()
        for node, edits in state:
            for edge, child in self.edges[node].items():
                reached.add((child, edits + (edge != letter)))
                end = self.ends[child]
                if edge == letter and not edits and end and self.terms[end][1]:
                    return end  # a stem: the rest of the word doesn't matter
            reached.add((node, edits + 1))
        return self._close(reached)

    def find(self, word: str) -> str | None:
        """The term closest to ``word``, if one is near enough."""
        state = self.start
        for letter in word:
            step = self.steps.get((state, letter))
            if step is None:
                step = self.steps[state, letter] = self._step(state, letter)
            if not step:
                return None
            if isinstance(step, str):
                return step
            state = step
        found = [(edits, self.ends[node]) for node, edits in state
                 if self.ends[node] and not self.terms[self.ends[node]][1]
                 and edits <= edits_allowed(self.ends[node])]
        return min(found)[1] if found else None


def score_text(text: str | None, lexicon: Lexicon, clean: frozenset[str], base: float) -> float:
    """Probability that at least one hit is meant; ``base`` without any hit."""
    hits = {word for word in set(words_of(text)) if word not in clean and lexicon.find(word)}
    if not hits:
        return base
    low = text.lower()
    spans = [m.span() for m in WORD.finditer(low)]
    spared = 1.0 - base
    for i, (start, end) in enumerate(spans):
        if low[start:end] not in hits:
            continue
        before = low[spans[max(i - CONTEXT, 0)][0]:start]
        after = low[end:spans[min(i + CONTEXT, len(spans) - 1)][1]]
        quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after)
        reported = REPORTS.intersection(WORD.findall(before))
        meant = lexicon.terms[lexicon.find(low[start:end])][0]
        spared *= 1.0 - meant * (0.2 if quoted else 1.0) * (0.7 if reported and quoted else 1.0)
    return 1.0 - spared


def _count(texts: DataFrame, forms) -> Counter:
    """In how many of the texts each form occurs; ``forms`` gives the forms of a set of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(forms(set(words_of(text))))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array(list(counts.values()), pa.int64())], ["form", "n"])

    return texts.select("text").mapInArrow(run, "form string, n long").groupBy("form").agg(F.sum("n").alias("n"))


def _stems(words: set[str]) -> set[str]:
    return {word[:n] for word in words for n in STEM if n <= len(word)} | {w for w in words if len(w) < STEM[0]}


def _evidence(bad: int, good: int, n_toxic: int, n_clean: int) -> float:
    """Log-likelihood ratio for a form being more frequent in toxic texts; 0 if it isn't."""
    if bad * n_clean <= good * n_toxic:
        return 0.0
    share = (bad + good) / (n_toxic + n_clean)
    cells = [(bad, n_toxic * share), (good, n_clean * share), (n_toxic - bad, n_toxic * (1 - share)),
             (n_clean - good, n_clean * (1 - share))]
    return 2 * sum(seen * math.log(seen / expected) for seen, expected in cells if seen)


def learn_lexicon(labelled: DataFrame, least_purity: float = LEAST_PURITY,
                  prior_texts: float = PRIOR_TEXTS) -> tuple[Lexicon, frozenset[str], float]:
    """Learn terms, the clean words that resemble them, and the share of toxic texts without a term.

    ``labelled`` has text and toxic (0 or 1). Equal texts and most near copies count once. A term needs no fixed number
    of texts: its counts must be beyond chance, given how many forms are looked at. A word that resembles a term is
    harmless if clean texts use it about as often as toxic ones; quoting it doesn't count.
    """
    runs = F.transform(F.regexp_extract_all("text", F.lit(r"\S+(?:\s+\S+){0,4}"), 0), lambda run: F.xxhash64(run))
    rows = materialize(labelled.filter("toxic is not null and text is not null")
                       .groupBy(F.array_min(runs).alias("least_run"))
                       .agg(F.max_by("text", F.struct("toxic", "text")).alias("text"), F.max("toxic").alias("toxic")),
                       "labelled")
    toxic, clean = rows.filter("toxic = 1"), rows.filter("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    # At most the forms of the training rows, whose number is bounded; one text is no evidence.
    support = {r.form: r.n for r in _count(toxic, _stems).filter("n > 1").collect()}
    known = frozenset(support)
    longer: dict[str, list[str]] = {}
    for form in support:
        longer.setdefault(form[:-1] if len(form) > STEM[0] else "", []).append(form)
    against = {r.form: r.n for r in _count(clean, lambda words: _stems(words) & known).collect()}

    def purity(stem: str) -> float:
        bad, good = support[stem] / max(n_toxic, 1), against.get(stem, 0) / max(n_clean, 1)
        return bad / (bad + good)

    beyond_chance = 2 * math.log((len(support) + 1) / CHANCE)
    telling = {s for s in support if purity(s) >= least_purity
               and _evidence(support[s], against.get(s, 0), n_toxic, n_clean) >= beyond_chance}
    terms: dict[str, tuple[float, bool]] = {}
    for stem in sorted(telling):
        if any(stem[:n] in telling for n in STEM if n < len(stem)):
            continue
        above = stem[:-1] if len(stem) > STEM[0] else stem
        above_share = support[above] / (support[above] + against.get(above, 0))
        while True:  # go down the trie while one branch holds nearly all texts
            branches = longer.get(stem, []) if len(stem) >= STEM[0] else []
            most = max(branches, key=lambda s: (support[s], s), default=stem)
            if most == stem or support[most] < 0.9 * support[stem]:
                break
            stem = most
        seen, spared = support[stem], against.get(stem, 0)
        terms[stem] = ((seen + prior_texts * above_share) / (seen + spared + prior_texts + 0.1), False)
    whole = {r.form: r.n for r in _count(toxic, lambda words: words & set(terms)).collect()}
    terms = {t: (weight, whole.get(t, 0) < 0.5 * support[t]) for t, (weight, _) in terms.items()}
    lexicon = Lexicon(terms)
    unquoted = clean.select(F.regexp_replace("text", QUOTED, " ").alias("text"))
    in_clean = {r.form: r.n for r in _count(unquoted, lambda words: {w for w in words if lexicon.find(w)}).collect()}
    alike = frozenset(in_clean) - frozenset(terms)
    in_toxic = {r.form: r.n for r in _count(toxic, lambda words: words & alike).collect()}

    def is_harmless(word: str) -> bool:
        bad = in_toxic.get(word, 0) * n_clean / max(n_toxic, 1) + RESEMBLING
        return bad < least_purity * (bad + in_clean[word])

    harmless = frozenset(filter(is_harmless, alike))
    missed = _count(toxic, lambda words: [] if any(lexicon.find(w) for w in words - harmless) else ["-"])
    n_missed = sum(r.n for r in missed.collect())
    return lexicon, harmless, (n_missed + 0.1) / (n_missed + n_clean + 1.0)


def score_toxicity(documents: DataFrame, model: tuple[Lexicon, frozenset[str], float],
                   score: str = "score") -> DataFrame:
    """Replace ``text`` by ``score``, the probability that the whole text is toxic.

    Null and empty texts get the score of texts without any hit. A column that has the name of the score is replaced.
    """
    terms, harmless, base = model[0].terms, model[1], model[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            scores = [score_text(t.as_py(), lexicon, harmless, base) for t in batch.column("text")]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(scores, pa.float64())],
                                             [*rest.schema.names, score])

    kept = documents.drop(score)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, f"{schema}, `{score}` double")


def learn_from_labels(documents: DataFrame, labels: DataFrame,
                      training_rows: int = TRAINING_ROWS) -> tuple[Lexicon, frozenset[str], float]:
    """Learn from at most ``training_rows`` labelled documents outside the held-out third."""
    chosen = (labels.filter(fold("doc_id", 3) != 1).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    return learn_lexicon(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the labels takes no part in learning."""
    documents = read_table(spark, tables_dir, "documents")
    model = learn_from_labels(documents, read_table(spark, tables_dir, "labels"))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    scored = score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    model = learn_from_labels(documents, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(documents.withColumn("_body", F.col("text")), model, "_toxicity")
    return (scored.filter(F.col("_toxicity") < THRESHOLD).withColumnRenamed("_body", "text")
            .select(documents.columns))
