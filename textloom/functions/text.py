"""Column expressions for cleaning, tokenizing and phrase extraction.

Every function here returns a ``Column`` built from Spark SQL built-ins, so the
work stays in the JVM and needs no Python worker.  The semantics follow Spark
ML's ``Tokenizer``, ``StopWordsRemover`` and ``NGram`` exactly, except that a
null text yields null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textloom.functions.stopwords import ENGLISH_STOP_WORDS

# Sentence punctuation deleted from reviews before tokenizing.
REVIEW_PUNCTUATION = "!,?."
# Posts additionally lose the ASCII double quote.
POST_PUNCTUATION = '!,?."'

# Java's ``\s``: space, tab, line feed, vertical tab, form feed, carriage return.
# The no-break space (U+00A0) is not whitespace here.
WHITESPACE = r"\s"

_EMPTY_STRINGS = "array<string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_class(chars: str) -> str:
    """A regex character class matching any one of ``chars`` literally."""
    escaped = "".join("\\" + ch if ch in "\\^]-[" else ch for ch in chars)
    return "[" + escaped + "]"


def clean_text(text: Column | str, chars: str = REVIEW_PUNCTUATION) -> Column:
    """Delete every character of ``chars``; nothing is inserted in its place.

    ``'Broke.Fast'`` becomes ``'BrokeFast'``.  Null stays null.
    """
    return F.regexp_replace(_col(text), char_class(chars), "")


def tokenize(text: Column | str) -> Column:
    """Lower-case, then split at each whitespace character.

    Matches ``pyspark.ml.feature.Tokenizer``: trailing empty pieces are
    dropped, inner and leading ones kept; ``''`` gives ``['']`` and an
    all-whitespace text gives ``[]``.  Null gives null.
    """
    lowered = F.lower(_col(text))
    trimmed = F.regexp_replace(lowered, WHITESPACE + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast(_EMPTY_STRINGS))
        .otherwise(F.split(trimmed, WHITESPACE, -1))
    )


def remove_stop_words(tokens: Column | str, words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words, keeping order, repeats and empty tokens."""
    stop = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(stop))


def ngrams(tokens: Column | str, n: int = 3) -> Column:
    """Space-joined runs of ``n`` consecutive tokens, in order.

    Fewer than ``n`` tokens give an empty array; null gives null.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    toks = _col(tokens)
    windows = F.transform(
        F.sequence(F.lit(1), F.size(toks) - n + 1),
        lambda i: F.array_join(F.slice(toks, i, n), " "),
    )
    return F.when(F.size(toks) >= n, windows).when(toks.isNotNull(), F.array().cast(_EMPTY_STRINGS))


def prefixed_tokens(tokens: Column | str, prefix: str) -> Column:
    """Tokens that start with ``prefix`` and have at least one more character
    (hashtags with ``'#'``, mentions with ``'@'``)."""
    return F.filter(_col(tokens), lambda t: t.startswith(prefix) & (F.length(t) > len(prefix)))


def with_phrase_features(
    df,
    text: str,
    chars: str = REVIEW_PUNCTUATION,
    n: int | None = 3,
    clean_col: str = "clean_text",
    tokens_col: str = "tokens",
    terms_col: str = "significant_tokens",
    ngrams_col: str = "ngrams",
):
    """Add the phrase pipeline's columns: cleaned text, tokens, significant
    tokens and (unless ``n`` is None) n-grams.

    Each stage is its own column so that Spark evaluates every array once
    instead of inlining it into the next stage's lambda.
    """
    out = (
        df.withColumn(clean_col, clean_text(text, chars))
        .withColumn(tokens_col, tokenize(clean_col))
        .withColumn(terms_col, remove_stop_words(tokens_col))
    )
    if n is not None:
        out = out.withColumn(ngrams_col, ngrams(terms_col, n))
    return out


def explode_counts(df, array_col: str, out: str, count: str, keep=()):
    """One row per distinct element of each row's array, with how often it
    occurs there and the ``keep`` columns.

    Elements are counted inside their row: grouping them instead would hold the
    distinct elements of all rows of a task in memory."""
    ordered = df.select(*keep, F.sort_array(array_col).alias("_sorted"))
    item = lambda i: F.get("_sorted", i)
    starts = F.filter(F.sequence(F.lit(0), F.size("_sorted") - 1), lambda i: (i == 0) | ~item(i).eqNullSafe(item(i - 1)))
    firsts = ordered.select(*keep, "_sorted", F.when(F.size("_sorted") > 0, starts).alias("_starts"))
    runs = F.transform("_starts", lambda i, k: F.struct(item(i).alias(out), (F.coalesce(F.get("_starts", k + 1), F.size("_sorted")) - i).cast("long").alias(count)))
    counted = explode_array(firsts.select(*keep, runs.alias("_runs")), "_runs", "_run", keep=keep)
    return counted.select(*keep, f"_run.{out}", f"_run.{count}").where(F.col(out).isNotNull())


def explode_array(df, array_col: str, out: str, keep=(), position: str | None = None):
    """One row per array element, with the ``keep`` columns.

    Uses ``explode_outer`` and then drops the null rows: a plain ``explode``
    over a derived array lets the optimizer copy the whole derivation into a
    non-empty filter, which multiplies the tokenizing work.
    """
    keep = list(keep)
    if position is None:
        return df.select(*keep, F.explode_outer(array_col).alias(out)).where(F.col(out).isNotNull())
    return (
        df.select(*keep, F.posexplode_outer(array_col).alias(position, out))
        .where(F.col(out).isNotNull())
        .withColumn(position, (F.col(position) + 1).cast("int"))
    )
