"""Quality rules on tokeniser fertility: how well a public vocabulary fits a text.

Ordinary prose gives a stable number of characters per token, few tokens that
are loose bytes of a character, and a varied mix of tokens.  Symbol soup,
broken encodings and repeated words leave the band that the other texts of the
same language form.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm import tokens
from queuelens.llm.staging import staged

#: How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{4096}")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
METRICS = ("chars_per_token", "byte_share", "entropy")
#: How many interquartile ranges beyond the quartiles a language's band reaches, and the least range taken for each metric.
REACH, LEAST_RANGE = 3.0, {"chars_per_token": 0.1, "byte_share": 0.02, "entropy": 0.03}

SCHEMA = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double"
)


@functools.cache
def _encoding(ranks: bytes):
    """The tokenizer of a rank file's content, and whether each token is part of a character only."""
    import tiktoken

    pairs = [line.split() for line in ranks.splitlines() if line]
    table = {base64.b64decode(word): int(rank) for word, rank in pairs}
    loose = np.zeros(max(table.values()) + 1, bool)
    for word, rank in table.items():
        loose[rank] = not _is_text(word)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), loose


def _is_text(word: bytes) -> bool:
    try:
        return bool(word.decode() or True)
    except UnicodeDecodeError:
        return False


def _per_row(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags)]
    return total[borders[1:]] - total[borders[:-1]]


def _repeated_lines(data: np.ndarray, borders: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.r_[borders[:-1], breaks + 1])
    end = np.sort(np.r_[breaks, borders[1:]])
    filled = np.r_[0, np.cumsum(~tokens.SPACE[data])]
    use = filled[end] > filled[start]
    start, end = start[use], end[use]
    row, n = np.searchsorted(borders, start, "right") - 1, len(borders) - 1
    _, once = tokens.distinct(tokens.span_hash(prefix, start, end), row)
    return np.bincount(row, minlength=n) - np.bincount(once, minlength=n)


def _repeated_words(words: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Per row, the words inside five-word windows that the text has more than once."""
    value, first = tokens.windows(words, row)
    order = np.lexsort((value, row[first]))
    value, first = value[order], first[order]
    same = (value[1:] == value[:-1]) & (row[first[1:]] == row[first[:-1]])
    twice = np.r_[same, False] | np.r_[False, same] if len(first) else np.zeros(0, bool)
    covered = np.zeros(len(words), bool)
    for k in range(tokens.SHINGLE_WORDS):
        covered[first[twice] + k] = True
    return np.bincount(row[covered], minlength=n)


def _token_ids(encoding, text: str) -> list[int]:
    """Tokens of a text.  Very long blank runs are cut, as the tokenizer can't take them whole."""
    cuts = [0, *(m.end() for m in LONG_BLANK.finditer(text)), len(text)]
    return [token for a, b in zip(cuts, cuts[1:]) for token in encoding.encode_ordinary(text[a:b])]


def _measured(ranks: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoding, loose = _encoding(ranks)
    for batch in batches:
        done = 0
        for _, data, borders in tokens.text_slices(batch.column("text")):
            n, prefix = len(borders) - 1, tokens.prefix_hash(data, fold_case=False)
            start, end, row = tokens.word_spans(data, borders)
            whole = (data & 0xC0) != 0x80
            fit = np.zeros((n, 4))
            for k in range(n):
                text = data[borders[k] : borders[k + 1]].tobytes().decode()
                if ids := _token_ids(encoding, text):
                    ids = np.array(ids)
                    share = np.unique(ids, return_counts=True)[1] / len(ids)
                    spread = -(share * np.log(share)).sum() / np.log(len(ids)) if len(ids) > 1 else 1.0
                    fit[k] = len(ids), len(text) / len(ids), loose[ids].mean(), spread
            counts = [
                np.bincount(row, minlength=n),
                _per_row(whole & ~tokens.SPACE[data], borders),
                _per_row(SYMBOLS[data], borders),
                _repeated_lines(data, borders, prefix),
                _repeated_words(tokens.span_hash(prefix, start, end), row, n),
                fit[:, 0].astype(np.int64),
            ]
            columns = [batch.column("doc_id").slice(done, n), batch.column("lang").slice(done, n)]
            columns += [pa.array(x.astype(np.int64)) for x in counts] + [pa.array(fit[:, k]) for k in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in SCHEMA.split(", ")])
            done += n


def fertility_rules(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Judge every document by plain counts and by its fit to a public vocabulary.

    ``vocabulary`` is a rank file (one base64 token and its rank a line); by
    default the many-language one in the folder that TOKENIZER_DIR names.  Only
    the driver reads it.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under ten words, or over a fifth of them repeated),
    ``kept``, and the metrics: ``n_tokens``, ``chars_per_token``, ``byte_share``
    (tokens that are loose bytes) and ``entropy`` (of the tokens, 1 if all
    differ).  A text is kept if it passes the base rules and each metric lies
    in the band of its language (null is one, too), taken from the quartiles
    of all its texts that pass the base rules.  Null text counts as empty and fails.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    measured = staged(docs.mapInArrow(functools.partial(_measured, ranks), SCHEMA), "fertility")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_quartiles") for m in METRICS]
    bands = measured.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(*quartiles)
    joined = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    fits = F.lit(True)
    for m in METRICS:
        low, high = F.col(f"{m}_quartiles")[0], F.col(f"{m}_quartiles")[1]
        reach = REACH * F.greatest(high - low, F.lit(LEAST_RANGE[m]))
        fits &= F.col(m).between(low - reach, high + reach)
    kept = ~F.col("base_failed") & F.coalesce(fits, F.lit(False))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return joined.select("doc_id", *counts, "base_failed", kept.alias("kept"), "n_tokens", *METRICS)
