"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter n-gram is bound from
the vectors of its letters, each rotated by its place; a text is the bundle
(sum) of its n-grams, and a language the bundle of its training texts.  A text
speaks the language whose prototype has the largest cosine with it.

Cosines are computed n-gram by n-gram: the dot product with a prototype is the
sum over a text's n-grams, and random n-gram vectors are orthogonal up to
noise, which gives the length of the text's bundle.  So no text needs a vector
of its own, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import read_corpus
from textloom.llm.word_hashing import text_slices

UNKNOWN = "und"
_EDGE = 0x20  # stands for every run of other characters than letters
_BITS = 21  # of a code point


class _Grams:
    """Letter trigrams of text slices, as packed code points."""

    def __init__(self) -> None:
        self.letter = np.full(0x110000, -1, np.int64)  # filled as characters appear

    def count(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """(first row, end row, row, trigram, times), sorted by row."""
        for row, stop, raw, offsets in text_slices(texts):
            points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            heads = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets]  # in characters
            new = np.flatnonzero(np.bincount(points, minlength=len(self.letter)))
            for c in new[self.letter[new] < 0]:
                self.letter[c] = ord(chr(c).lower()[0]) if chr(c).isalpha() else _EDGE
            rows = np.repeat(np.arange(stop - row), np.diff(heads))
            letters = self.letter[points]
            # An edge stands before each text, and runs of edges shrink to one.
            letters, rows = np.insert(letters, heads[:-1], _EDGE), np.insert(rows, heads[:-1], np.arange(stop - row))
            keep = np.ones(len(letters), bool)
            keep[1:] = (letters[1:] != _EDGE) | (letters[:-1] != _EDGE) | (rows[1:] != rows[:-1])
            letters, rows = np.append(letters[keep], [_EDGE, _EDGE]), np.append(rows[keep], [-1, -1])
            # At the end of a text, the edge of the next one closes its last word.
            a, b, c = letters[:-2], letters[1:-1], letters[2:]
            inside = (b != _EDGE) & (rows[:-2] == rows[1:-1])
            used, dense = np.unique(letters, return_inverse=True)
            size = len(used)
            code = ((rows[:-2] * size + dense[:-2]) * size + dense[1:-1]) * size + dense[2:]
            code, times = np.unique(code[inside], return_counts=True)
            at, gram = np.divmod(code, size**3)
            packed = (used[gram // size**2] << 2 * _BITS) | (used[gram // size % size] << _BITS) | used[gram % size]
            yield row, stop, at, packed, times


def _vectors(grams: np.ndarray, dims: int, seed: int) -> np.ndarray:
    """The bound vectors of packed trigrams."""
    mask = (1 << _BITS) - 1
    parts = [(grams >> 2 * _BITS) & mask, (grams >> _BITS) & mask, grams & mask]
    used, at = np.unique(np.stack(parts), return_inverse=True)
    letters = np.stack([np.random.default_rng([seed, int(c)]).integers(0, 2, dims, np.int8) * 2 - 1 for c in used])
    at = at.reshape(3, -1)
    return np.roll(letters, 2, 1)[at[0]] * np.roll(letters, 1, 1)[at[1]] * letters[at[2]]


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang", dims: int = 4096, seed: int = 7) -> dict[str, np.ndarray]:
    """One prototype for every non-null language of ``labelled``, from all of
    its texts.  n-gram counts are summed first, so a task bundles a language
    from as many rows as it has distinct n-grams.  The driver receives one
    vector for each language."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = _Grams()
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            index = langs.indices.to_numpy()
            for row, _, at, packed, times in grams.count(batch.column(1)):
                order = np.lexsort((packed, index[row + at]))
                of, packed, times = index[row + at][order], packed[order], times[order]
                first = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (packed[1:] != packed[:-1])])) if len(of) else of[:0]
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(of[first])), pa.array(packed[first]),
                     pa.array(np.add.reduceat(times, first) if len(first) else times.astype(np.int64))], names=["lang", "gram", "n"])

    def bundle(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(dims, np.float64)
        for k in range(0, len(table), 2048):
            part = table.slice(k, 2048)
            total += part["n"].to_numpy().astype(np.float64) @ _vectors(part["gram"].to_numpy(), dims, seed)
        return pa.table({"lang": [key[0].as_py()], "prototype": [total / (np.linalg.norm(total) or 1)]})

    counts = (labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
              .mapInArrow(tally, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rows = counts.groupBy("lang").applyInArrow(bundle, "lang string, prototype array<double>").collect()
    return {r["lang"]: np.array(r["prototype"]) for r in sorted(rows, key=lambda r: r["lang"])}


def identify_language(text: Column, prototypes: dict[str, np.ndarray], seed: int = 7) -> Column:
    """(lang, score) of a text column.  ``score`` is the cosine, from 0 to 1.
    The language is ``und`` and the score 0 for a null text, one without a
    letter, and where nothing was learned; of equal cosines the language that
    sorts first wins."""
    names = list(prototypes)
    matrix = np.stack([prototypes[k] for k in names], 1).astype(np.float32) if names else np.zeros((1, 0), np.float32)

    @F.arrow_udf("lang string, score double")
    def closest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams = _Grams()
        known, dots = np.zeros(0, np.int64), np.zeros((0, len(names)))
        for texts in batches:
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for row, stop, at, packed, times in grams.count(texts):
                if not len(at) or not names:
                    continue
                new = np.setdiff1d(packed, known)
                if len(new):
                    more = np.concatenate([_vectors(new[k:k + 2048], len(matrix), seed).astype(np.float32) @ matrix for k in range(0, len(new), 2048)])
                    order = np.argsort(np.concatenate([known, new]))
                    known, dots = np.concatenate([known, new])[order], np.concatenate([dots, more])[order]
                first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
                dot = np.add.reduceat(dots[np.searchsorted(known, packed)] * times[:, None], first)
                length = np.sqrt(np.add.reduceat(times.astype(np.float64)**2, first) * len(matrix))
                best = dot.argmax(1)
                langs[row + at[first]] = np.array(names, object)[best]
                scores[row + at[first]] = np.clip(dot[np.arange(len(best)), best] / length, 0, 1)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], names=["lang", "score"])

    return closest(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them;
    ``held_out`` marks the rest."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    prototypes = learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
