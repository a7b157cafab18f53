"""Per-document text statistics, computed in pure Spark SQL without a shuffle."""

from pyspark.sql import DataFrame

from riskloom.functions.columns import aliased_columns
from riskloom.llm.corpus import WORD_PATTERN

_REPEAT_WINDOW = 5


def compute_text_statistics(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the following counts over each full, non-null `text`:

    - `n_words` and `word_chars`: words and the code points they contain
    - `n_symbols`: characters in `#*$%&|<>`; `n_capitals`: uppercase letters; `n_exclamations`: `!` and `?`
    - `n_lines`: lines containing a word; `n_dup_lines`: those that duplicate an earlier line
    - `n_repeat_words`: words covered by a repeated word 5-gram, including its first occurrence
    """
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})"
    tokenized = texts.select(
        *passthrough_cols,
        "text",
        *aliased_columns(
            words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)", lines=lines
        ),
    )
    prefix_words = ", ".join(
        f"words[i + {offset}]" for offset in range(_REPEAT_WINDOW - 1)
    )
    build_ngram = f"(last, i) -> concat_ws(' ', {prefix_words}, last)"
    stats = tokenized.select(
        *passthrough_cols,
        *aliased_columns(
            n_words="bigint(size(words))",
            word_chars="bigint(length(concat_ws('', words)))",
            n_symbols="bigint(regexp_count(text, '[#*$%&|<>]'))",
            n_capitals=r"bigint(regexp_count(text, r'\p{Lu}'))",
            n_exclamations="bigint(octet_length(text) - octet_length(replace(replace(text, '!'), '?')))",
            n_lines="bigint(size(lines))",
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
            windows=f"transform(slice(words, {_REPEAT_WINDOW}, size(words)), {build_ngram})",
        ),
    )
    # Sorting makes duplicate n-grams adjacent. Most texts have none, so run a cheaper hash-based check first.
    sorted_ngrams = "sort_array(transform(windows, (words, start) -> named_struct('words', words, 'start', start)))"
    has_duplicates = "size(array_distinct(windows)) < size(windows)"
    with_sorted_ngrams = stats.selectExpr(
        "*", f"if({has_duplicates}, {sorted_ngrams}, array()) AS ordered"
    )
    is_duplicate = "(window, i) -> window.words IN (get(ordered, i - 1).words, get(ordered, i + 1).words)"
    newly_covered = f"least(start - covered.last, {_REPEAT_WINDOW})"
    repeat_word_count = (
        f"aggregate(sort_array(filter(ordered, {is_duplicate}).start),"
        f" named_struct('words', 0L, 'last', -{_REPEAT_WINDOW}),"
        f" (covered, start) -> named_struct('words', covered.words + {newly_covered}, 'last', start)).words"
    )
    return with_sorted_ngrams.selectExpr(
        "*", f"{repeat_word_count} AS n_repeat_words"
    ).drop("windows", "ordered")
