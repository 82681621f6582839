"""Toxicity of texts by a weighted lexicon.

Texts are folded first (case, look-alike letters, digits that stand for letters,
characters of no width), then one Aho-Corasick pass finds all lexicon terms and all
exception phrases.  Accents tell words apart in many languages, so texts that have some
are searched both with and without them.  A term inside an exception phrase does not
count.  The weights of the others, per word of text, give the score.

The lexicon is learnt from labelled documents: words that occur almost only in
toxic ones, and beginnings of words where the endings vary.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.tables import map_batches, read_table, written

#: Cyrillic and Greek letters that look like Latin ones, each above its look-alike.
LOOK_ALIKES = str.maketrans(
    "авсԁеһіјӏорԛѕтухѵԝαβεικνορτυχ",
    "abcdehijlopqstyxvwabeiknoptux",
)
#: Digits and signs written for letters; l and i share one form because 1 stands for both.
SUBSTITUTES = str.maketrans("013457@$l", "oieastasi")
#: Accents that no letter takes up, and characters of no width.
UNSEEN = dict.fromkeys([*range(0x300, 0x370), 0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF])
#: A look-alike of a letter that has a substitute folds to what the letter itself folds to.
FOLDING = {code: chr(letter).translate(SUBSTITUTES) for code, letter in LOOK_ALIKES.items()} | SUBSTITUTES | UNSEEN

#: Harmless phrases that contain words of abuse.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "circus clown", "pond scum", "soap scum")

#: A document is rejected from this score on.
THRESHOLD = 0.3


class Term(NamedTuple):
    text: str
    whole_word: bool
    weight: float


def fold(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)  # makes full-width characters plain
    return text.lower().translate(FOLDING)


class _WithoutAccents(dict):
    """Code -> the folded letter below its accents; fills itself as texts are read."""

    def __missing__(self, code: int) -> str:
        letter, *accents = unicodedata.normalize("NFD", chr(code))
        self[code] = letter.translate(FOLDING) if accents and all(ord(a) in UNSEEN for a in accents) else chr(code)
        return self[code]


WITHOUT_ACCENTS = _WithoutAccents()


def words_of(folded: str) -> set[str]:
    return {word.strip(".,;:!?\"'()*#%-_") for word in folded.split()}


class Scorer:
    """Scores texts with a lexicon; ``density`` is the weight per word that gives a score of one half."""

    def __init__(self, terms: list[Term], exceptions: tuple[str, ...] = EXCEPTIONS, density: float = 0.03):
        import ahocorasick

        self._density = density
        patterns = {fold(phrase): (True, 0.0) for phrase in exceptions}
        patterns |= {term.text: (term.whole_word, term.weight) for term in terms}
        self._automaton = ahocorasick.Automaton()
        for pattern, (whole, weight) in patterns.items():
            self._automaton.add_word(pattern, (len(pattern), whole, weight))
        if patterns:
            self._automaton.make_automaton()

    def score(self, text: str | None) -> float:
        """From 0 (no term, or no text) towards 1."""
        if not text or not len(self._automaton):
            return 0.0
        folded, found, excepted = fold(text), set(), set()
        for form in (folded,) if folded.isascii() else (folded, folded.translate(WITHOUT_ACCENTS)):
            for last, (length, whole, weight) in self._automaton.iter(form):
                start, end = last - length + 1, last + 1
                if not ((start and form[start - 1].isalnum()) or (whole and form[end: end + 1].isalnum())):
                    (found if weight else excepted).add((start, end, weight))
        total = sum(w for a, b, w in found if not any(x <= a and b <= y for x, y, _ in excepted))
        if not total:
            return 0.0
        per_word = total / (len(folded.split()) + 10)
        return per_word / (per_word + self._density)


def choose_terms(counts: list[tuple[str, bool, int, int]], toxic_docs: int, clean_docs: int, share: float = 0.01) -> list[Term]:
    """Lexicon terms from (text, whole_word, toxic documents, clean documents) rows.

    A term occurs in ``share`` of the toxic documents at least, so the rare words
    of a few documents with near copies don't count as abuse.
    A beginning stands in the lexicon only if it covers far more documents than any
    single word with it, in its longest form that loses none of them.
    """
    fewest = max(3, share * toxic_docs)

    def weight(toxic, clean):
        return math.log((toxic + 0.5) / (toxic_docs + 1)) - math.log((clean + 0.5) / (clean_docs + 1))

    telling = {(text, whole): (toxic, weight(toxic, clean)) for text, whole, toxic, clean in counts
               if toxic >= fewest and weight(toxic, clean) > 3 and clean * 20 <= toxic}
    most_of_one_word, longer = Counter(), Counter()
    for (text, whole), (toxic, _) in telling.items():
        for n in range(BEGINNING[0], len(text) + whole):
            target = most_of_one_word if whole else longer
            target[text[:n]] = max(target[text[:n]], toxic)
    stems = {text for (text, whole), (toxic, _) in telling.items()
             if not whole and toxic >= 1.5 * most_of_one_word[text] and longer[text] < 0.98 * toxic}
    covered = lambda text, n: any(text[:k] in stems for k in range(BEGINNING[0], n))
    return sorted(Term(text, whole, w) for (text, whole), (_, w) in telling.items()
                  if (not covered(text, len(text) + 1) if whole else text in stems and not covered(text, len(text))))


#: Shortest and longest beginnings of words that are counted.
BEGINNING = (4, 8)


def _count_words(batches):
    """(term, whole_word, toxic documents, clean documents) of one task."""
    counts = {1: Counter(), 0: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = words_of(fold(text or ""))
            found = {(word, True) for word in words if 2 < len(word) < 40}
            found |= {(word[:n], False) for word in words for n in range(BEGINNING[0], min(BEGINNING[1], len(word)) + 1)}
            counts[toxic].update(found)
    terms = list(counts[1] | counts[0])
    for at in range(0, len(terms), 50_000):
        some = terms[at: at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in some]), pa.array([w for _, w in some]), *(pa.array([counts[k][t] for t in some], pa.int64()) for k in (1, 0))],
            ["term", "whole_word", "toxic", "clean"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> list[Term]:
    """Learn terms from at most ``sample`` toxic and ``sample`` clean labelled documents.

    The sample is drawn by the hash of the id.  Labels that are null, or whose
    document is missing, are left out; without toxic ones the lexicon is empty.  With
    only a few dozen toxic documents, or a very large vocabulary, a rare word can enter
    by chance and reject clean documents, so look through the terms then.
    """
    draw = lambda toxic: labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    drawn = draw(1).unionByName(draw(0)).dropDuplicates(["doc_id"])
    # Of documents with the same longest word one counts, else near copies would teach their own rare words.
    longest = F.array_max(F.transform(F.split("text", r"\s+"), lambda word: F.struct(F.length(word), word)))
    chosen = written(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most 2 * sample ids
                     .withColumn("longest", longest).dropDuplicates(["longest", "toxic"]), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    counts = (map_batches(chosen.select("text", "toxic"), _count_words, "term string, whole_word boolean, toxic long, clean long")
              .groupBy("term", "whole_word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # A sample of fixed size has a bounded number of words that occur in several of its documents.
    rows = counts.where("toxic >= 3 and clean * 20 <= toxic").collect()
    return choose_terms([tuple(r) for r in rows], sizes.get(1, 0), sizes.get(0, 0))


def score_toxicity(docs: DataFrame, terms: list[Term]) -> DataFrame:
    """One row per row of ``docs``, repeated ones included: doc_id, score.

    Whole texts are read, however long.  Null and empty texts score 0; other columns
    are ignored, and an empty table gives an empty result.
    """

    def score(batches):
        scorer = Scorer(terms)
        for batch in batches:
            scores = [scorer.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double")


def without_toxic(docs: DataFrame, terms: list[Term], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` scores below ``threshold``."""

    def keep(batches):
        scorer = Scorer(terms)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(text) < threshold for text in batch.column("text").to_pylist()], pa.bool_()))

    return map_batches(docs, keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def corpus_lexicon(spark: SparkSession, data_dir: str) -> list[Term]:
    """The lexicon that the labelled documents outside the held-out quarter teach."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), corpus_lexicon(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
