"""Quality rules over documents, applied as a short-circuit cascade.

Each rule rejects a document by one measure.  Their cost and the share they
reject are estimated on a sample, and the rule that rejects most per second
runs first; later rules only see what is left.  The order changes the time,
never the verdict.

A null or empty text has no words; every rule keeps it, and the base measures
are 0, so ``base_failed`` is true for it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ritma.llm import words as W

# Documents on which rules are timed; the sample only sets their order.
SAMPLE_DOCUMENTS = 2000

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
# Bytes that begin a code point in UTF-8.
_BEGINS = np.ones(256, bool)
_BEGINS[0x80:0xC0] = False

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))


def too_many_symbols(text: bytes) -> bool:
    """More than one symbol of ``#*$%&|<>`` for every five words."""
    return 5 * (len(text) - len(text.translate(None, SYMBOLS))) > len(text.split())


def shouting(text: bytes) -> bool:
    """Over half of the unaccented letters are capitals, in at least 40 letters."""
    upper = len(text) - len(text.translate(None, _UPPER))
    letters = upper + len(text) - len(text.translate(None, _LOWER))
    return letters >= 40 and 2 * upper > letters


def exclaiming(text: bytes) -> bool:
    """More than one exclamation mark for every three words."""
    return 3 * text.count(b"!") > len(text.split())


def odd_word_length(text: bytes) -> bool:
    """Words of under 2 or over 20 bytes on average."""
    words = text.split()
    size = sum(map(len, words))
    return bool(words) and not 2 * len(words) <= size <= 20 * len(words)


def repeated_lines(text: bytes) -> bool:
    """Over half of the lines with a word, of at least four, repeat an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) >= 4 and 2 * len(set(lines)) < len(lines)


def stuttering(text: bytes) -> bool:
    """Over a third of the words equal the word before."""
    words = text.split()
    return 3 * sum(map(bytes.__eq__, words, words[1:])) > len(words) > 0


RULES: dict[str, Callable[[bytes], bool]] = {
    rule.__name__: rule
    for rule in (too_many_symbols, shouting, exclaiming, odd_word_length, repeated_lines, stuttering)
}


def order_rules(
    docs: DataFrame,
    rules: dict[str, Callable[[bytes], bool]] = RULES,
    sample: int = SAMPLE_DOCUMENTS,
) -> list[str]:
    """Names of the rules, the highest rejection per second on a sample first."""
    step = max(1, docs.count() // sample)
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(0)]
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected = sum(map(rule, texts))
                yield pa.RecordBatch.from_pylist(
                    [{"rule": name, "rejected": rejected, "seconds": time.perf_counter() - began}]
                )

    found = picked.mapInArrow(run, "rule string, rejected long, seconds double").groupBy("rule")
    rate = {
        r["rule"]: r["rejected"] / max(r["seconds"], 1e-9)
        for r in found.agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()
    }
    return sorted(rules, key=lambda name: (-rate.get(name, 0.0), name))


def _repeated_words(block: W.Block, k: int = 8) -> np.ndarray:
    """Per document, the words covered by k-word windows that it holds twice or more."""
    at, doc = W.starts(block.bounds, k)
    key = W.mix(W.ngrams(block.word, k)[at] + W.mix(doc.astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(block.word) + 1, np.int32)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + k, -1)
    covered = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
    return np.diff(covered[block.bounds])


def _repeated_line_count(text: bytes) -> int:
    seen: set[bytes] = set()
    count = 0
    for line in text.split(b"\n"):
        if line.strip():
            count += line in seen
            seen.add(line)
    return count


def _measures(texts: pa.Array) -> Iterator[tuple[W.Block, list[np.ndarray]]]:
    for block in W.blocks(texts):
        def per_doc(flag: np.ndarray, ends: np.ndarray = block.offsets) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flag, dtype=np.int64))[ends])

        raw, ends = block.data.tobytes(), block.offsets
        lines = [_repeated_line_count(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield block, [
            block.counts(),
            per_doc(_BEGINS[block.data] & ~W.SPACE[block.data]),
            per_doc(_IS_SYMBOL[block.data]),
            np.array(lines, np.int64),
            _repeated_words(block),
        ]


def apply_rules(
    docs: DataFrame, order: list[str], rules: dict[str, Callable[[bytes], bool]] = RULES
) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks documents of under 20 words or with over 30% of their
    words in repeated 8-word windows; these are rejected before the cascade.
    ``failed_rule`` names the rule that ended it, null if none did.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for block, columns in _measures(texts):
                n_words, repeated = columns[0], columns[4]
                failed = (n_words < 20) | (100 * repeated > 30 * n_words)
                raw, by = block.data.tobytes(), []
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True)):
                    text = raw[a:b]
                    by.append(None if failed[i] else next((n for n in order if rules[n](text)), None))
                kept = ~failed & np.array([x is None for x in by], bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[block.first : block.until],
                        *(pa.array(c.astype(np.int64)) for c in columns),
                        pa.array(failed),
                        pa.array(kept),
                        pa.array(by, pa.string()),
                    ],
                    names=["doc_id", *names, "base_failed", "kept", "failed_rule"],
                )

    kinds = ", ".join(f"{n} long" for n in names)
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id long, {kinds}, base_failed boolean, kept boolean, failed_rule string"
    )
