"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure of a text is a built-in SQL expression, so the whole judgement runs inside
the scan's stage, without Python and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodwatch.llm.columns import bind

SPACE = r"[\x20\x09-\x0D]+"

#: Frequent function words by language code.
STOP_WORDS = {
    "en": "the of and to in is that for with was it on a be are this by from or as at have not",
    "de": "der die das und in zu den von mit ist nicht ein eine für auf im sich dem des",
    "fr": "le la les de des du et en un une que qui dans est pour pas sur au avec il",
    "es": "el los las que y del se por con para una no su al lo",
}


@dataclass(frozen=True)
class Rule:
    """Keep texts whose ``measure`` lies between ``low`` and ``high`` (None: no border)."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Borders for prose; each measure is a column of :func:`measures`.
DEFAULT_RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("repeated_line_ratio", None, 0.3),
    Rule("repeated_word_ratio", None, 0.5),
    Rule("shouted_ratio", None, 0.7),
    Rule("bullet_line_ratio", None, 0.9),
)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a run of ``width`` words that the array holds twice or more.

    The windows' hashes are only sorted when some repeat; then each repeated window adds the
    words that the one before it did not cover.
    """

    def covered(windows: Column) -> Column:
        in_order = F.sort_array(windows)

        def repeats(s: Column) -> Column:
            n = F.size(s)
            sides = F.zip_with(
                F.zip_with(s, F.slice(s, 2, n), lambda a, b: F.struct(a.alias("at"), b["hash"].alias("next"))),
                F.concat(F.array(F.lit(None).cast("bigint")), F.transform(F.slice(s, 1, n - 1), lambda x: x["hash"])),
                lambda x, before: F.struct(
                    x["at"]["start"].alias("start"),
                    ((x["at"]["hash"] == x["next"]) | F.coalesce(x["at"]["hash"] == before, F.lit(False))).alias("again"),
                ),
            )
            return F.sort_array(F.transform(F.filter(sides, lambda x: x["again"]), lambda x: x["start"]))

        def lengths(starts: Column) -> Column:
            gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(width), F.coalesce(b - a, F.lit(width))))
            return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, x: total + x)

        return bind(bind(in_order, repeats), lengths)

    def judge(hashes: Column) -> Column:
        with_start = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(covered(with_start))

    def windows(hashes: Column) -> Column:
        n = F.size(hashes)
        joined = hashes
        for j in range(1, width):
            joined = F.zip_with(joined, F.slice(hashes, 1 + j, n), lambda a, b: F.xxhash64(a, b))
        return F.slice(joined, 1, n - (width - 1))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < width + 1, F.lit(0).cast("bigint")).otherwise(bind(bind(hashed, windows), judge))


def measures(text: Column) -> Column:
    """Struct of all measures of one text; null counts as empty."""
    stop_words = F.array(*[F.lit(w) for w in dict.fromkeys(" ".join(STOP_WORDS.values()).split())])

    def of_text(whole: Column) -> Column:
        words = F.filter(F.split(whole, SPACE), lambda w: w != "")
        lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

        def of_parts(p: Column) -> Column:
            w, x = p["words"], p["lines"]
            return F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.aggregate(w, F.lit(0).cast("bigint"), lambda n, v: n + F.length(v)).alias("word_chars"),
                F.regexp_count(p["text"], F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
                repeated_window_words(w).alias("n_repeat_words"),
                F.size(F.filter(w, lambda v: F.array_contains(stop_words, F.lower(v)))).cast("bigint").alias("n_stop_words"),
                F.size(F.filter(w, lambda v: (F.upper(v) == v) & (F.lower(v) != v))).cast("bigint").alias("n_shouted"),
                F.size(x).cast("bigint").alias("n_lines"),
                F.size(F.filter(x, lambda v: v.rlike(r"^\s*[-*•]"))).cast("bigint").alias("n_bullet_lines"),
            )

        return bind(F.struct(whole.alias("text"), words.alias("words"), lines.alias("lines")), of_parts)

    return bind(F.coalesce(text.cast("string"), F.lit("")), of_text)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def ratios(m: Column) -> dict[str, Column]:
    """The measures that rules may name, from the struct of :func:`measures`."""
    return {
        "n_words": m["n_words"],
        "mean_word_length": _ratio(m["word_chars"], m["n_words"]),
        "symbol_ratio": _ratio(m["n_symbols"], m["n_words"]),
        "stop_word_ratio": _ratio(m["n_stop_words"], m["n_words"]),
        "repeated_line_ratio": _ratio(m["n_dup_lines"], m["n_lines"]),
        "repeated_word_ratio": _ratio(m["n_repeat_words"], m["n_words"]),
        "shouted_ratio": _ratio(m["n_shouted"], m["n_words"]),
        "bullet_line_ratio": _ratio(m["n_bullet_lines"], m["n_lines"]),
    }


def compile_rules(m: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Array of the names of the rules that a text breaks."""
    known = ratios(m)
    broken = []
    for rule in rules:
        value = known[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def judge_quality(
    docs: DataFrame,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str | None = None,
) -> DataFrame:
    """The id column, the struct ``measures`` and ``broken_rules`` of every row.

    A text is good when ``broken_rules`` is empty. Words are separated by ASCII white space;
    null texts count as empty and have measures of 0. With ``lang_col`` the rule of stop words
    holds only for texts whose stated language has a list of them. An empty table gives an
    empty one.
    """
    listed = F.lit(True) if lang_col is None else F.coalesce(F.col(lang_col).cast("string").isin(*STOP_WORDS), F.lit(False))
    measured = docs.select(F.col(id_col), listed.alias("listed"), measures(F.col(text_col)).alias("measures"))
    broken = compile_rules(F.col("measures"), rules)
    return measured.select(
        id_col, "measures", F.when(F.col("listed"), broken).otherwise(F.array_remove(broken, "stop_word_ratio")).alias("broken_rules")
    )
