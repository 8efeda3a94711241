"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts and digits
or signs written for letters.  An Aho-Corasick automaton then finds all
stems of the lexicon in one pass, each at the start of a word.  The weights
found are added up and normalised by length.  Exception phrases, in which a
stem is harmless, cancel the stems inside them.

Stems, weights, exceptions and the cut between the classes are learned from
labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root, ship_package

#: Letters of other scripts that look like Latin ones, and the Latin ones.
LOOKS = "аеорсухіјѕԁһкмтвгո" "αεορυχικντ" "ⅰ"
LATIN = "aeopcyxijsdhkmtbrn" "aeopuxiknt" "i"
#: Digits and signs written for letters.
STANDS = "013457@$€"
FOR = "oieastase"
FOLD = str.maketrans(LOOKS + STANDS, LATIN + FOR) | dict.fromkeys(map(ord, "­​‌‍⁠﻿"))
FOLD |= {0xFF41 + k: chr(97 + k) for k in range(26)}  # full-width a to z

WORD = re.compile(r"[^\W\d_]+")
SHORTEST, LONGEST = 4, 12


def fold(text: str) -> str:
    """Lower case with look-alikes and substitutions replaced and invisible characters dropped."""
    return text.lower().translate(FOLD)


@dataclass
class ToxicLexicon:
    """Weighted stems, exception phrases, and the density at which a text scores 0.5."""

    stems: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    cut: float = 1.0
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def hits(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(start, end, stem) of every stem at the start of a word of a folded text, without those in exceptions."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for pattern in {*self.stems, *self.exceptions}:
                self._automaton.add_word(pattern, pattern)
            if len(self._automaton):
                self._automaton.make_automaton()
        if not len(self._automaton):
            return
        found, harmless = [], []
        for last, pattern in self._automaton.iter(text):
            start = last + 1 - len(pattern)
            if start == 0 or not text[start - 1].isalpha():
                if pattern in self.exceptions and not text[last + 1:last + 2].isalpha():
                    harmless.append((start, last + 1))
                if pattern in self.stems:
                    found.append((start, last + 1, pattern))
        yield from (h for h in found if not any(a <= h[0] and h[1] <= b for a, b in harmless))

    def density(self, text: str) -> float:
        """The weight found in a text against the logarithm of its length."""
        weight = sum(self.stems[stem] for _, _, stem in self.hits(fold(text)))
        return weight / math.log2(64 + len(text)) if weight else 0.0

    def score(self, text: str) -> float:
        """0 without any stem, 0.5 at the learned cut, towards 1 beyond it."""
        density = self.density(text)
        return density / (density + self.cut)


def _counted(sample: DataFrame, phrases) -> DataFrame:
    """How many toxic and how many clean texts hold each phrase that ``phrases(text)`` gives."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                totals[toxic].update(set(phrases(text)))
        names = sorted(totals[0].keys() | totals[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([t[n] for n in names], pa.int64()) for t in totals)], ["phrase", "clean", "toxic"])

    return (sample.mapInArrow(count, "phrase string, clean long, toxic long").groupBy("phrase")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _stems(text: str) -> Iterator[str]:
    for word in set(WORD.findall(fold(text))):
        yield from (word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1))


def _best_cut(densities: list[tuple[float, int]]) -> float:
    """The density that separates the classes with the smallest sum of both error rates."""
    toxic = max(1, sum(label for _, label in densities))
    clean = max(1, len(densities) - toxic)
    best, cut, missed, alarms = math.inf, 1.0, 0, clean
    ordered = sorted(densities)
    for k, (density, label) in enumerate(ordered):
        missed, alarms = missed + label, alarms - (1 - label)
        above = ordered[k + 1][0] if k + 1 < len(ordered) else 2 * density
        if above > density and missed / toxic + alarms / clean < best:
            best, cut = missed / toxic + alarms / clean, (density + above) / 2
    return cut


def learn_lexicon(docs: DataFrame, labels: DataFrame, texts_per_class: int = 5000, least_texts: int = 5,
                  least_weight: float = 3.0, largest: int = 20_000) -> ToxicLexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    It is fitted on a bounded sample: about ``texts_per_class`` labelled
    texts of each class, by hash of the id.  A stem needs ``least_texts``
    toxic texts and ``least_weight``, the logarithm of how much likelier it
    is in toxic texts; the ``largest`` most telling ones are looked at.  Null
    labels and texts are left out, and an id that is labelled twice counts as
    toxic if either label says so.  Without toxic labels the lexicon is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, texts_per_class / sizes.get(1, 1))).otherwise(min(1.0, texts_per_class / sizes.get(0, 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # The chosen labels are bounded by the sample size, so they can be broadcast.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    counts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not counts.get(1):
        return ToxicLexicon({})

    rate = (F.col("toxic") + 0.5) / (counts[1] + 1) / ((F.col("clean") + 0.5) / (counts.get(0, 0) + 1))
    telling = (_counted(sample, _stems).where(F.col("toxic") >= least_texts).withColumn("weight", F.log(rate)).where(F.col("weight") >= least_weight)
               .orderBy((F.col("weight") * F.col("toxic")).desc(), F.length("phrase").desc(), "phrase").limit(largest).collect())
    stems: dict[str, float] = {}
    prefixes: set[str] = set()
    for row in telling:  # of a family of stems, the one that tells most
        stem = row["phrase"]
        if stem not in prefixes and not any(stem[:n] in stems for n in range(SHORTEST, len(stem))):
            stems[stem] = row["weight"]
            prefixes.update(stem[:n] for n in range(SHORTEST, len(stem) + 1))
    plain = ToxicLexicon(stems)

    def around(text: str) -> Iterator[str]:
        """Each stem's word together with the word before or after it."""
        folded = fold(text)
        for start, end, _ in plain.hits(folded):
            word = WORD.match(folded, start)
            if before := re.search(r"[^\W\d_]+ $", folded[max(0, start - 40):start]):
                yield before[0] + word[0]
            if after := re.compile(r" [^\W\d_]+").match(folded, word.end()):
                yield word[0] + after[0]

    harmless = _counted(sample, around).where((F.col("clean") >= least_texts) & (F.log(rate) < 0)).orderBy(F.desc("clean"), "phrase").limit(largest).collect()
    lexicon = ToxicLexicon(stems, frozenset(r["phrase"] for r in harmless))

    @F.arrow_udf("double")
    def density(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.density(t) for t in texts.to_pylist()], pa.float64())

    lexicon.cut = _best_cut([tuple(r) for r in sample.select(density("text"), "toxic").collect()])
    return lexicon


def toxicity(docs: DataFrame, lexicon: ToxicLexicon, text: str = "text") -> Column:
    """A column with the score, 0 to 1, of every whole text; null and empty texts score 0."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64())

    return score(F.coalesce(docs[text], F.lit("")))
