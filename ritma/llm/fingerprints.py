"""Fingerprints of documents from the words that tell them apart (I-Match).

Very common words say little about a document, and rare ones are often typing
errors.  The lexicon holds the words in between: a band of inverse document
frequency.  A document's terms are its distinct words in the lexicon, sorted.
Each signature hashes the terms that fall into one of several random subsets of
the lexicon, so a change leaves the signatures of all subsets that it does not
touch.  Subsets of sparser samples of the lexicon serve longer texts.

A document with few terms in the lexicon is described by all its words.  Null
and empty texts have no terms; all of these get the same fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that more than this share of the documents hold are left out.
MOST_COMMON = 0.1
# A word must be in so many documents that no more than this number of words can be.
LEXICON_WORDS = 50_000
# Longer words are left out, which bounds the lexicon's size.
LONGEST_WORD = 40
# Lines that the lexicon is dealt into, so that a word is looked up among few others.
LEXICON_SLOTS = 1 << 14
# Documents with fewer terms in the lexicon use all their words.
FEWEST_TERMS = 8
# Random samples of the lexicon, each within the one before: one term in so many.
SAMPLES = (1, 4, 16, 64, 256, 1024)
# Subsets of each sample, of an eighth of its terms each.
SUBSETS = 14
# Samples with more of a document's terms are left out: any change would touch all subsets.
MOST_TERMS = 64


def _words(text: Column) -> Column:
    """Distinct words in lower case, without ASCII punctuation."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.array_remove(F.array_distinct(words), "")


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(LEXICON_SLOTS))


def choose_lexicon(docs: DataFrame) -> str:
    """Words of middling document frequency, at most ``LEXICON_WORDS``, for ``fingerprint``.

    The words stand in ``LEXICON_SLOTS`` lines by their hash, with spaces around each.

    The lower limit of the frequency is the number of all (document, word)
    pairs over ``LEXICON_WORDS``: no more words than that can reach it, however
    large the corpus is.  A word must be in two documents at least.
    """
    held = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # One row per frequency instead of one per word.
    sizes = held.groupBy("n").agg(F.count("*").alias("words"))
    pairs = sizes.agg(F.coalesce(F.sum(F.col("n") * F.col("words")), F.lit(0))).first()[0]
    least = max(2, pairs / LEXICON_WORDS)
    most = max(2, docs.count() * MOST_COMMON)
    band = held.where((F.col("n") >= least) & (F.col("n") <= most) & (F.length("word") <= LONGEST_WORD))
    slots = dict.fromkeys(range(LEXICON_SLOTS), " ")
    for slot, word in band.select(_slot(F.col("word")), "word").orderBy("word").collect():
        slots[slot] += word + " "
    return "\n".join(slots.values())


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _without_bits(codes: Column, mask: int) -> Column:
    return F.filter(codes, lambda code: code.bitwiseAND(F.lit(mask)) == 0)


def _signature(codes: Column) -> Column:
    return F.when(F.size(codes) > 0, F.right(F.hex(F.xxhash64(codes)), F.lit(4))).otherwise("")


def fingerprint(text: Column, lexicon: str) -> Column:
    """A hash of all terms, then the signatures for each sample of the lexicon."""
    slots = F.split(F.lit(lexicon), "\n")

    def terms(words: Column) -> Column:
        chosen = F.filter(words, lambda word: F.contains(F.get(slots, _slot(word)), F.concat(F.lit(" "), word, F.lit(" "))))
        return _with(chosen, lambda some: F.array_sort(F.when(F.size(some) >= FEWEST_TERMS, some).otherwise(words)))

    def signatures(codes: Column) -> Column:
        """One per subset; empty if no term is in it."""
        subsets = [_without_bits(codes, 7 << (16 + 3 * i)) for i in range(SUBSETS)]
        return F.concat_ws("-", F.transform(F.array(*subsets), _signature))

    def levels(codes: Column, sample: int) -> Column:
        here = F.when((F.size(codes) > 0) & (F.size(codes) <= MOST_TERMS), signatures(codes)).otherwise("")
        if sample == SAMPLES[-1]:
            return here
        rest = SAMPLES[SAMPLES.index(sample) + 1]
        return F.concat_ws("/", here, _with(_without_bits(codes, rest - 1), lambda some: levels(some, rest)))

    codes = _with(_with(_words(text), terms), lambda found: F.transform(found, lambda term: F.xxhash64(term)))
    return _with(codes, lambda all_: F.concat_ws("/", F.hex(F.xxhash64(all_)), levels(all_, SAMPLES[0])))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures, 0 to 1, among the subsets that both fingerprints describe and one has terms in."""

    def level(pair: Column) -> Column:
        return F.arrays_zip(F.split(pair["a"], "-").alias("a"), F.split(pair["b"], "-").alias("b"))

    levels = F.arrays_zip(F.split(a, "/").alias("a"), F.split(b, "/").alias("b"))
    both = F.filter(F.slice(levels, 2, len(SAMPLES)), lambda p: (p["a"] != "") & (p["b"] != ""))
    used = F.filter(F.flatten(F.transform(both, level)), lambda p: (p["a"] != "") | (p["b"] != ""))
    share = _with(used, lambda u: F.size(F.filter(u, lambda p: p["a"] == p["b"])) / F.greatest(F.size(u), F.lit(1)))
    return F.when(a == b, 1.0).otherwise(share)
