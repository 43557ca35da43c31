"""Line-first quality rules, in Spark's own functions.

Every line of a document is judged on its punctuation, on looking like a
navigation bar and on being boilerplate.  Failing lines are removed, and a
document that loses too much of its text that way is rejected.  Documents that
are too short, or that mostly repeat themselves, are rejected beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, as_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A document is rejected when less than this share of its characters survives line cleaning.
MIN_KEPT_SHARE = 0.5
# Shares of a line's characters above which it fails: symbols, and capital letters.
MAX_SYMBOL_SHARE = 0.1
MAX_CAPITAL_SHARE = 0.6
# A line of at least this many words fails when each distinct word occurs more than MAX_WORD_REUSE times on average.
REUSE_MIN_WORDS = 10
MAX_WORD_REUSE = 4

SYMBOLS = r"#*$%&|<>"
# Marks that stand between the entries of a menu or breadcrumb line.
MENU_MARKS = r"|»›>•·"
# Boilerplate phrases count in lines of at most this many characters; a long paragraph may mention them.
BOILERPLATE_MAX_CHARS = 300
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies"
    r"|enable javascript|javascript is (disabled|required)|subscribe to our newsletter|sign up for our newsletter"
    r"|click here to|powered by wordpress|lorem ipsum)\b"
)
FIGURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "clean_text",
)
_SPACE_CLASS = r"[\x20\x09-\x0D]"
_POSITION_BITS = 24


def _size_without(c: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(c, pattern, ""))


def _count(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern))


def _line_passes(line: Column, repeats: Column) -> Column:
    """Whether one line may stay; lines without a word pass (they carry nothing to judge).

    Cheap tests come first, so that plain prose is read only a few times.
    ``repeats`` says whether the document repeats itself at all.
    """
    n_words = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    marked = line.rlike(f"[{SYMBOLS}{MENU_MARKS}!?]")
    punctuation = (_count(line, f"[{SYMBOLS}]") > MAX_SYMBOL_SHARE * F.length(line)) | (
        4 * _count(line, "[!?]{2,}") > n_words
    )
    navigation = 3 * _count(line, f"[{MENU_MARKS}]") > n_words
    shouting = (F.length(line) >= 20) & (_count(line, r"\p{Lu}") > MAX_CAPITAL_SHARE * (F.length(line) - n_words))
    boilerplate = (F.length(line) <= BOILERPLATE_MAX_CHARS) & line.rlike(BOILERPLATE)
    words = F.split(line, _SPACE_CLASS + "+")
    reuse = repeats & (n_words >= REUSE_MIN_WORDS) & (n_words > MAX_WORD_REUSE * F.size(F.array_distinct(words)))
    return ~((marked & (punctuation | navigation)) | shouting | boilerplate | reuse)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by 3-word windows that occur twice or more in the text.

    Needs ``_words``.  Each window becomes one long, its hash above its position,
    so equal windows are neighbours after a plain sort; the words themselves are
    compared before a window counts.
    """
    mask = (1 << _POSITION_BITS) - 1
    word = lambda i: F.get("_words", i)
    packed = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.shiftleft(F.xxhash64(word(i), word(i + 1), word(i + 2)), _POSITION_BITS).bitwiseOR(i.cast("long")),
    )
    df = df.withColumn(
        "_sorted",
        F.when(F.size("_words") >= 4, F.sort_array(packed)).otherwise(F.array().cast("array<bigint>")),
    )
    at = lambda window: window.bitwiseAND(F.lit(mask)).cast("int")

    def same(window: Column, i: Column) -> Column:
        other = F.get("_sorted", i)
        equal = F.shiftright(window, _POSITION_BITS) == F.shiftright(other, _POSITION_BITS)
        for k in range(3):
            equal = equal & (word(at(window) + k) == word(at(other) + k))
        return F.coalesce(equal, F.lit(False))

    repeated = F.filter("_sorted", lambda window, i: same(window, i + 1) | same(window, i - 1))
    df = df.withColumn("_repeats", F.sort_array(F.transform(repeated, at)))
    # Each window covers three words; words shared with the next repeated window count once.
    steps = F.zip_with(
        F.slice("_repeats", 1, F.greatest(F.size("_repeats") - 1, F.lit(0))),
        F.slice("_repeats", 2, F.greatest(F.size("_repeats") - 1, F.lit(0))),
        lambda a, b: F.least(b - a, F.lit(3)),
    )
    covered = F.aggregate(steps, F.lit(3).cast("long"), lambda total, s: total + s)
    return df.withColumn("n_repeat_words", F.when(F.size("_repeats") > 0, covered).otherwise(F.lit(0).cast("long")))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its quality figures, its verdict ``kept`` and ``clean_text``.

    Null and empty texts have no words and are rejected.  Adds ``n_words``,
    ``word_chars`` (characters inside words), ``n_symbols``, ``n_dup_lines``
    (lines equal to an earlier one), ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``clean_text`` (the lines that passed).  Columns of the same
    names are replaced; all others stay.  Rows are judged one by one, so
    repeated rows and ties need no rule.
    """
    df = docs.withColumn("_text", as_text(text))
    trimmed = F.expr(f"trim(BOTH '{''.join(f'\\u{ord(c):04x}' for c in SPACES)}' FROM _text)")
    df = df.withColumn("_trimmed", trimmed)
    df = df.withColumn(
        "_words",
        F.when(F.col("_trimmed") == "", F.array().cast("array<string>")).otherwise(
            F.split("_trimmed", _SPACE_CLASS + "+")
        ),
    )
    df = df.withColumn("_lines", F.split("_text", "\n"))
    worded = F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("_worded", worded)
    df = (
        _repeated_words(df)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", _size_without(F.col("_text"), f"[^{SYMBOLS}]+").cast("long"))
        .withColumn("n_dup_lines", (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"))
        .withColumn(
            "clean_text",
            F.array_join(F.filter("_lines", lambda line: _line_passes(line, F.col("n_repeat_words") > 0)), "\n"),
        )
    )
    df = df.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    ).withColumn(
        "kept", ~F.col("base_failed") & (F.length("clean_text") >= MIN_KEPT_SHARE * F.length("_text"))
    )
    # As output of a generator the figures are computed once, also where a caller filters by one of them.
    figures = F.inline(F.array(F.struct(*FIGURES)))
    return df.select(*[df[c] for c in docs.columns if c not in FIGURES], figures)
