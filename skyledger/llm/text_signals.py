"""Quality signals that measure how closely a text resembles prose, as a single column expression with no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.columns import WORD_PATTERN, count_matches, let, words

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


def compute_text_signals(text: Column) -> Column:
    """Return the quality signals of a non-null text as a struct of longs.

    `n_words` and `word_chars` count words and their code points; `n_symbols` and `n_capitals` count characters.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by repeated word trigrams, including the first occurrence.
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_signals(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count_matches(text, SYMBOL_PATTERN),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_signals(tokens, lines)),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is packed into a long, with its hash in the high 32 bits and its position in the low 32. Sorting
    these finds the few candidates whose words must be compared.
    """

    def encode_ngram(last_word: Column, start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(tokens[start + step] for step in range(WINDOW_WORDS - 1)), last_word
        )
        return F.shiftleft(ngram_hash, 32).bitwiseOR(start)

    def decode_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int") + 1
        return F.struct(
            F.array_join(F.slice(tokens, start, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    packed_ngrams = F.transform(
        F.slice(tokens, WINDOW_WORDS, F.size(tokens)), encode_ngram
    )
    candidates = _filter_repeated_items(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _filter_repeated_items(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        repeated,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. `key` must be the items' leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
