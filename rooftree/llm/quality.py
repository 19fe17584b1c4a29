"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

Each document is evaluated independently during the scan, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rooftree.llm.documents import sanitise_text
from rooftree.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from rooftree.llm.tasks import Columns, with_computed_columns
from rooftree.llm.words import WordPositions, find_words, is_space

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Terminal punctuation in Latin, Arabic, Indic, Armenian, Ethiopic or CJK script, then any quotes, brackets or footnotes.
_CLOSING_PUNCTUATION = r"""(["'”’»«“)\]」』]|\[\d+\])*"""
SENTENCE_END = rf"([.!?…؟۔।։።]{_CLOSING_PUNCTUATION}([\s\x{{A0}}]|$)|[。！？]{_CLOSING_PUNCTUATION})"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"\|| [>»›·•/] "
# Link and button labels, matched against the whole line.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log ?in",
    "log ?out",
    "sign (in|up|out)",
    "register",
    "about us",
    "contact us",
    "(next|previous)( page)?",
    "back to top",
    "skip to (main )?content",
    "(read|learn|show) more",
    "click here",
    "share( this)?",
    r"page \d+ of \d+",
)
# Phrases from legal, consent and promotional notices in English, German, French, Spanish, Portuguese and Italian.
NOTICE_PHRASES = (
    "all rights reserved",
    r"copyright (\(c\)|©|\d{4})",
    r"© ?\d{4}",
    "licen[cs]ed under",
    "spdx-license-identifier",
    "terms of (use|service)",
    "(privacy|cookie) policy",
    "(uses?|accept|of) cookies",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwende[nt] cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "utilis(e|ons) des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "utiliza(mos)? cookies",
    "todos os direitos reservados",
    "tutti i diritti riservati",
    "informativa sulla privacy",
)

_QUALITY_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_share double,
    clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5

    # A line is a fragment if more than this fraction of it follows its last complete sentence.
    max_unfinished_share: float = 0.5
    # A hard-wrapped line has a length in this range and, with the next word, reaches this fraction of the next line's.
    min_wrapped_chars: int = 28
    max_wrapped_chars: int = 132
    min_wrapped_fill: float = 0.8
    # Wrapped lines that run for more words than this without ending a sentence are treated as a list, not prose.
    max_sentence_words: int = 100
    # A line is noise if it has at least `min_marks` symbols and exclamation marks, and exceeds `max_marks_per_word`.
    min_marks: int = 4
    max_marks_per_word: float = 0.5
    # A line with two or more separators is a menu if its entries average at most this many words.
    max_menu_entry_words: int = 4
    # Longer lines are treated as prose that merely mentions a notice.
    max_notice_words: int = 40
    # Shorter lines, such as "Yes.", are allowed to repeat.
    min_repeated_line_words: int = 4
    # Case-insensitive regular expressions.
    notice_phrases: Sequence[str] = NOTICE_PHRASES


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add `clean_text`, the `kept` flag and the underlying quality metrics to each document.

    Text is split on line feeds. A line containing at least one word is removed if it violates any of these rules:

    - punctuation: it has a high density of symbols and exclamation marks, or is mostly an incomplete sentence, unless
      it is a full line of hard-wrapped prose whose sentence ends on a later line;
    - navigation: it is a menu, a breadcrumb trail or a standalone link;
    - boilerplate: it is a short notice, or duplicates an earlier line of the document.

    `n_<rule>_lines` counts each rule's violations, and `lost_share` is the fraction of `word_chars` removed.
    The other metrics describe the original text: `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank lines that equal an earlier line) and `n_repeat_words` (words in trigrams that
    occur more than once). `base_failed` is true if the document is too short or too repetitive.
    `kept` is true unless `base_failed` is true or `lost_share` exceeds `max_lost_share`.

    A null or empty text gets 0 for every metric and is rejected. Texts are never truncated.
    Duplicate rows each get the same result, and empty input gives empty output. No other column is read,
    and any existing column with the same name as a result column is overwritten.
    """
    return with_computed_columns(
        docs,
        [sanitise_text(text)],
        partial(_evaluate_quality, rules),
        _QUALITY_RESULT_SCHEMA,
    )


def _evaluate_quality(rules: QualityRules, texts: pa.Array) -> Columns:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    doc_offsets = split_texts.offsets.to_numpy()
    line_bytes = RaggedArray.from_binary(lines)
    data = line_bytes.values
    words = find_words(line_bytes)
    line_words = np.diff(words.offsets)
    line_chars = line_bytes.lengths - line_bytes.count(
        is_space(data) | (data & 0xC0 == 0x80)
    )
    line_symbols = line_bytes.count(
        reduce(np.logical_or, (data == symbol for symbol in SYMBOLS))
    )
    lines_by_doc = RaggedArray(np.arange(len(lines)), doc_offsets)
    is_duplicate = _is_duplicate(
        _factorize_pairs(lines_by_doc.owners, _factorize(lines))
    ) & (line_words > 0)

    def sum_per_doc(line_values: np.ndarray) -> np.ndarray:
        return RaggedArray(line_values, doc_offsets).sums()

    n_marks = line_symbols + line_bytes.count(data == ord("!"))
    is_noisy = (n_marks >= rules.min_marks) & (
        n_marks > rules.max_marks_per_word * line_words
    )
    is_navigation = _is_navigation_line(rules, lines, line_words)
    is_boilerplate = _is_boilerplate_line(rules, lines, line_words, is_duplicate)
    fragment_bytes = _count_trailing_fragment_bytes(lines)
    is_wrapped = _is_hard_wrapped(
        rules,
        words,
        line_chars,
        doc_offsets,
        ~(is_noisy | is_navigation | is_boilerplate),
    )
    is_continued = _is_continued_sentence(
        rules, is_wrapped, fragment_bytes < line_bytes.lengths, line_words
    )
    is_fragment = (
        fragment_bytes > rules.max_unfinished_share * line_bytes.lengths
    ) & ~is_continued
    fails_punctuation = (line_words > 0) & (is_noisy | is_fragment)
    violations = {
        "punctuation": fails_punctuation,
        "navigation": is_navigation,
        "boilerplate": is_boilerplate,
    }
    is_removed = reduce(np.logical_or, violations.values())
    remaining = lines_by_doc.where(~is_removed)

    n_words = sum_per_doc(line_words)
    word_chars = sum_per_doc(line_chars)
    n_repeat_words = _count_repeated_words(
        RaggedArray(_factorize_words(data, words), words.offsets[doc_offsets])
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = sum_per_doc(line_chars * is_removed) / np.maximum(word_chars, 1)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_per_doc(line_symbols),
        "n_dup_lines": sum_per_doc(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        **{f"n_{rule}_lines": sum_per_doc(mask) for rule, mask in violations.items()},
        "lost_share": lost_share,
        "clean_text": pc.binary_join(
            pa.ListArray.from_arrays(remaining.offsets, lines.take(remaining.values)),
            "\n",
        ),
    }


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _count_trailing_fragment_bytes(lines: pa.Array) -> np.ndarray:
    """Count the bytes after the last complete sentence in each line."""
    unterminated_lines = pc.if_else(
        _matches_pattern(lines, rf"({SENTENCE_END}|:)\s*$"), "", lines
    )
    return pc.binary_length(
        pc.replace_substring_regex(unterminated_lines, f"^.*{SENTENCE_END}", "")
    ).to_numpy()


def _is_hard_wrapped(
    rules: QualityRules,
    words: WordPositions,
    word_chars: np.ndarray,
    doc_offsets: np.ndarray,
    is_prose: np.ndarray,
) -> np.ndarray:
    """Flag prose lines that were broken only to fit a line width and continue on the next line."""
    n_words = np.diff(words.offsets)
    widths = word_chars + n_words - 1
    is_eligible = is_prose & (n_words > 0) & (widths <= rules.max_wrapped_chars)
    first_word_lengths = np.append(words.stops - words.starts, 0)[words.offsets[:-1]]
    is_full = widths + 1 + np.roll(
        first_word_lengths, -1
    ) >= rules.min_wrapped_fill * np.roll(widths, -1)
    is_wrapped = (
        is_eligible
        & np.roll(is_eligible, -1)
        & is_full
        & (widths >= rules.min_wrapped_chars)
    )
    is_wrapped[doc_offsets[1:] - 1] = False
    return is_wrapped


def _is_continued_sentence(
    rules: QualityRules,
    is_wrapped: np.ndarray,
    has_sentence_end: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Flag wrapped lines that belong to a sentence of plausible length ending on a later line."""
    is_boundary = has_sentence_end | ~is_wrapped
    boundaries = np.flatnonzero(is_boundary)
    word_offsets = lengths_to_offsets(n_words)
    words_between = (
        word_offsets[boundaries] - word_offsets[np.append(0, boundaries[:-1] + 1)]
    )
    is_sentence = has_sentence_end[boundaries] & (
        words_between <= rules.max_sentence_words
    )
    return is_wrapped & np.append(is_sentence, False)[np.cumsum(is_boundary)]


def _is_navigation_line(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray
) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy()
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_entry_words * (n_separators + 1)
    )
    return is_menu | _matches_pattern(
        lines, rf"^[^\pL\pN]*({'|'.join(MENU_ENTRIES)})[^\pL\pN]*$"
    )


def _is_boilerplate_line(
    rules: QualityRules, lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    has_phrase = bool(rules.notice_phrases) and _matches_pattern(
        lines, "|".join(rules.notice_phrases)
    )
    is_notice = (n_words <= rules.max_notice_words) & has_phrase
    return is_notice | (is_duplicate & (n_words >= rules.min_repeated_line_words))


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes starting at 0, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize((left << 32) | right)


def _factorize_words(data: np.ndarray, words: WordPositions) -> np.ndarray:
    offsets = np.cumsum(np.append(0, words.stops - words.starts))
    return _factorize(RaggedArray(data[~is_space(data)], offsets).to_binary())


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - REPEAT_WINDOW + 1, 0)
    )
    word_indices = [starts + offset for offset in range(REPEAT_WINDOW)]
    ngram_codes = reduce(
        _factorize_pairs,
        (words.values[indices] for indices in word_indices),
        words.owners[starts],
    )
    is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
    is_covered = np.zeros(len(words.values), bool)
    for indices in word_indices:
        is_covered[indices[is_repeated]] = True
    return words.count(is_covered)
