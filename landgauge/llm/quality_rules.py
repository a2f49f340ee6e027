"""Quality rules: counts that expose junk, and a likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed words and word pairs (Xie, Santurkar, Ma and Liang, *Data
selection for language models via importance resampling*, NeurIPS 2023). A document's score is its log-likelihood
ratio divided by its number of n-grams, and a fixed threshold decides, so nothing is random.

Everything is built-in expressions. Fitting shuffles one count per bucket and task; applying shuffles nothing.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from landgauge.errors import ParameterError, require_positive
from landgauge.execution import broadcast_if_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# In nats per n-gram. It lies below 0 so that a corpus which is already as good as its target loses nothing by chance.
MIN_LOG_RATIO = -0.1

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3


def fit_log_ratios(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    buckets: int = 1 << 15,
    smoothing: float = 20.0,
) -> list[float]:
    """Per bucket, the natural log of its probability in the trusted documents over that in all documents.

    ``trusted`` lists values of ``doc_id``; unknown, null and repeated ones don't matter. Every row of ``documents``
    counts, repeated rows as often as they occur. The raw counts are scaled to the size of the target and both get
    ``smoothing`` added, so that a rare bucket says little. Without trusted words all ratios are 0.
    """
    require_positive(buckets=buckets)
    if not smoothing > 0:
        raise ParameterError(f"smoothing must be above 0, not {smoothing!r}.")
    marks = broadcast_if_small(
        trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    )
    counts = (
        documents.select("doc_id", "text")
        .join(marks, "doc_id", "left")
        .select(
            "is_trusted",
            explode(_let(_hash_words(_split_words("text")), _hash_ngrams)).alias(
                "ngram"
            ),
        )
        .groupBy(pmod("ngram", lit(buckets)).alias("bucket"))
        .agg(F.count("is_trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    target_share = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    ratios = [0.0] * buckets
    for row in counts:
        ratios[row.bucket] = round(
            math.log((row.target + smoothing) / (row.raw * target_share + smoothing)), 4
        )
    return ratios


def apply_rules(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Adds to every row the measures of its whole text and the verdict, replacing columns of the same names.

    - ``n_words`` and ``word_chars``: runs of anything but ASCII white space, and the code points in them.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in a three-word window that occurs more than once, going by a 64-bit hash.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` of them repeated.
    - ``log_ratio``: the mean of ``log_ratios`` over all words and word pairs.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``.

    A null or empty text has 0 everywhere and isn't kept. Rows are independent, so repeated rows get the same verdict
    and an empty table stays empty. A text of n words takes n log n steps.
    """
    holder = "_".join(
        [
            "verdict",
            *(name for name in documents.columns if name.lower().startswith("verdict")),
        ]
    )
    # Behind a generator the struct is computed once, however many of its fields later filters use.
    judged = documents.withColumn(
        holder, explode(array(_evaluate_rules(log_ratios, min_log_ratio)))
    )
    fields = {
        name: judged[holder][name] for name in judged.schema[holder].dataType.names
    }
    return judged.withColumns(fields).drop(holder)


def filter_by_rules(
    documents: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """The rows that ``apply_rules`` keeps, with their columns unchanged."""
    return documents.filter(_evaluate_rules(log_ratios, min_log_ratio)["kept"])


def _evaluate_rules(log_ratios: Sequence[float], min_log_ratio: float) -> Column:
    text = coalesce("text", lit(""))
    table = from_json(
        lit(json.dumps(list(log_ratios), separators=(",", ":"))), "array<double>"
    )

    def add_ratio(total: Column, ngram: Column) -> Column:
        return total + get(table, pmod(ngram, lit(len(log_ratios))).cast("int"))

    def measure(words: Column, hashes: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
        )
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(f"[{_SYMBOLS}]")),
            _let(lines, lambda found: size(found) - size(array_distinct(found))),
            _count_repeated_words(hashes),
        )
        log_ratio = aggregate(_hash_ngrams(hashes), lit(0.0), add_ratio) / greatest(
            2 * size(words) - 1, lit(1)
        )
        named = (
            count.cast("bigint").alias(name)
            for name, count in zip(COUNT_COLUMNS, counts, strict=True)
        )
        return struct(*named, log_ratio.alias("log_ratio"))

    def decide(found: Column) -> Column:
        failed = (found.n_words < MIN_WORDS) | (
            100 * found.n_repeat_words > MAX_REPEATED_PERCENT * found.n_words
        )
        return found.withField("base_failed", failed).withField(
            "kept", ~failed & (found.log_ratio >= min_log_ratio)
        )

    return _let(
        _let(
            _split_words(text),
            lambda words: _let(
                _hash_words(words), lambda hashes: measure(words, hashes)
            ),
        ),
        decide,
    )


def _split_words(text: Column | str) -> Column:
    return array_remove(split(text, _WHITESPACE_PATTERN), "")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_ngrams(hashes: Column) -> Column:
    pairs = transform(
        _slice_from(hashes, 1),
        lambda second, place: xxhash64(get(hashes, place), second),
    )
    return concat(hashes, pairs)


def _count_repeated_words(hashes: Column) -> Column:
    """Sorts the windows so that equal ones meet, and counts the words under those that have an equal neighbour."""

    def window(last: Column, start: Column) -> Column:
        key = xxhash64(
            *(get(hashes, start + step) for step in range(_REPEAT_NGRAM_SIZE - 1)), last
        )
        return struct(key.alias("key"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(found: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["key"] for step in (-1, 1))
            return (before == found["key"]) | (after == found["key"])

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        news = transform(
            starts,
            lambda start, place: least(
                start - get(starts, place - 1), lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return aggregate(news, lit(0), lambda total, new: total + new)

    return _let(
        _let(
            sort_array(transform(_slice_from(hashes, _REPEAT_NGRAM_SIZE - 1), window)),
            repeated_starts,
        ),
        covered,
    )


def _slice_from(values: Column, place: int) -> Column:
    return F.slice(values, place + 1, size(values))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Computes the value once for all of its uses. A plain column used in a lambda may be computed per element."""
    return get(transform(array(value), lambda bound: body(bound)), 0)
