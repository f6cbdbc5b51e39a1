"""Learned quality rules: an ordered list of threshold conditions that reject documents.

Sequential covering grows a conjunction of thresholds that holds for bad documents and few good
ones, prunes conditions that do not help on documents kept aside, sets the covered documents
aside and starts again. Each condition gets new thresholds, from the labelled documents that
earlier rules leave and the rule so far covers; they are fine in the tails, where a rare kind of
bad text stands out. Spark counts all these documents by threshold, and only the counts reach the
driver. The rules become one ordered Spark conditional expression.

A null text has no words. Without labels the list is empty and only the fixed limits reject.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.frames import UPPER, WORD_GAP, kept_table, remainder, texts

SYMBOLS = "#*$%&|<>"
#: Shares of a text that rules may limit; each is between 0 and 1 or a small mean.
MEASURES = ("symbol_share", "repeat_share", "dup_line_share", "upper_share", "word_length")
#: Thresholds are these quantiles of the bad and of the good documents, and the middle between neighbours.
TAIL = [0.0, 0.0001, 0.001, 0.003, 0.01, 0.03, 0.05, 0.1, 0.25]
STEPS = [*TAIL, 0.5, *(1 - q for q in reversed(TAIL))]
MOST_RULES, MOST_CONDITIONS = 32, 3
#: A rule must reject this many labelled documents at this precision or better.
LEAST_COVERED, LEAST_PRECISION = 5, 0.9


def _repeated_words():
    """How many words lie in three-word windows that occur twice or more in the text.

    Windows are sorted by hash within the document, so equal ones stand side by side; the
    places of the repeated ones, in order, then say how many words they cover.
    """
    return F.expr("""
        aggregate(
            sort_array(transform(
                filter(windows, (w, i) -> (i > 0 and windows[i - 1].hash = w.hash)
                    or (i + 1 < size(windows) and windows[i + 1].hash = w.hash)), w -> w.at)),
            cast(struct(0, -3) as struct<words:bigint,last:int>),
            (done, at) -> struct(done.words + least(3, at - done.last) as words, at as last),
            done -> done.words)""")


def measures(docs: DataFrame) -> DataFrame:
    """doc_id with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the shares."""
    counted = (
        texts(docs)
        .withColumn("words", F.filter(F.split("text", WORD_GAP), lambda w: w != ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("windows", F.expr("""
            if(size(words) < 3, array(), sort_array(transform(sequence(0, greatest(size(words), 3) - 3),
                i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as at))))"""))
        # Through a generator, so that later filters use these values and don't compute them again.
        .select("doc_id", F.inline(F.array(F.struct(
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.regexp_replace("text", WORD_GAP, "")).cast("long").alias("word_chars"),
            (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words().alias("n_repeat_words"),
            F.size("lines").alias("n_lines"),
            (F.char_length("text") - F.char_length(F.translate("text", UPPER, ""))).alias("n_upper")))))
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return counted.select(
        "*", share("n_symbols", "word_chars").alias("symbol_share"), share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"), share("n_upper", "word_chars").alias("upper_share"),
        share("word_chars", "n_words").alias("word_length"))


def fails_limits() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


class DecisionList:
    """Rules in order; each is a list of (measure, '>' or '<=', threshold)."""

    def __init__(self, rules: list[list[tuple[str, str, float]]]):
        self.rules = rules

    def rejects(self) -> Column:
        """True where some rule holds; the number of the first is `first_rule`."""
        return self.first_rule().isNotNull()

    def first_rule(self) -> Column:
        found = F.lit(None).cast("int")
        for i, rule in reversed(list(enumerate(self.rules))):
            found = F.when(_holds(rule), i).otherwise(found)
        return found


def _holds(rule: list[tuple[str, str, float]]) -> Column:
    holds = F.lit(True)
    for measure, sign, limit in rule:
        holds = holds & (F.col(measure) > limit if sign == ">" else F.col(measure) <= limit)
    return holds


def thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """For each measure, where to cut the rows, in ascending order."""
    row = rows.select(*(
        F.percentile_approx(F.when(F.col("bad") == bad, F.col(m)), STEPS, 100_000).alias(f"{m}_{bad}")
        for m in MEASURES for bad in (True, False))).first()
    cuts = {}
    for m in MEASURES:
        values = sorted({*(row[f"{m}_True"] or []), *(row[f"{m}_False"] or [])})
        cuts[m] = sorted({*values, *((a + b) / 2 for a, b in zip(values, values[1:], strict=False))})
    return cuts


def next_condition(rows: DataFrame) -> tuple[tuple[int, int], tuple[float, int], tuple[str, str, float] | None]:
    """Bad and good documents among `rows`, and the worth, bad documents and condition of the best way to narrow them."""
    cuts = thresholds(rows)
    level = lambda m: F.size(F.filter(F.array(*map(F.lit, cuts[m])), lambda c: F.col(m) > c)) if cuts[m] else F.lit(0)
    counts = {m: [[0, 0] for _ in range(len(cuts[m]) + 1)] for m in MEASURES}
    for c in (
        rows.select("bad", F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), level(m).alias("level")) for m in MEASURES))))
        .groupBy("measure", "level").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
    ):
        counts[c["measure"]][c["level"]] = [c["bad"], c["good"]]
    everything = tuple(map(sum, zip(*counts[MEASURES[0]], strict=True)))
    best, chosen = (0.0, 0, 0), None
    for m in MEASURES:
        bad = good = 0
        for i, limit in enumerate(cuts[m]):
            bad, good = bad + counts[m][i][0], good + counts[m][i][1]
            # Of two thresholds that cover the same documents, the one further from ordinary values.
            for sign, b, g, strict in (("<=", bad, good, -i), (">", everything[0] - bad, everything[1] - good, i)):
                if (found := (worth(b, g), b, strict)) > best or chosen is None:
                    best, chosen = found, (m, sign, limit)
    return everything, best[:2], chosen


def worth(bad: int, good: int) -> float:
    """Precision pulled towards one half while few documents are covered."""
    return (bad + 1) / (bad + good + 2)


def learn(measured: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn which documents to reject from `labels` (doc_id, quality: 1 good, 0 bad)."""
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    left = measured.join(known, "doc_id").where(~fails_limits()).select(
        *MEASURES, (F.col("quality") == 0).alias("bad"), (remainder("doc_id", 4) == 0).alias("aside")).checkpoint()
    rules: list = []
    while len(rules) < MOST_RULES:
        rule: list = []
        while len(rule) < MOST_CONDITIONS:
            (bad, good), (value, _), condition = next_condition(left.where(~F.col("aside") & _holds(rule)))
            if condition is None or not bad or not good and rule or value <= worth(bad, good):
                break
            rule.append(condition)
        if not rule:
            break
        # How many documents meet each combination of the conditions.
        cells = left.groupBy("aside", F.array(*(_holds([c]) for c in rule)).alias("met")).agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()

        def counts(some: list, sides: tuple, rule: list = rule, cells: list = cells) -> tuple[int, int]:
            hit = [c for c in cells if c["aside"] in sides and all(m for m, x in zip(c["met"], rule, strict=True) if x in some)]
            return sum(c["bad"] for c in hit), sum(c["good"] for c in hit)

        aside = lambda some: worth(*counts(some, (True,)))
        kept = rule
        while len(kept) > 1 and aside(less := max(([c for c in kept if c != x] for x in kept), key=aside)) >= aside(kept):
            kept = less
        bad, good = counts(kept, (True, False))
        if bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append(kept)
        left = left.where(~_holds(kept))
    return DecisionList(rules)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, `base_failed`, and `kept` by the limits and the learned rules."""
    measured = kept_table(measures(docs))  # a few numbers for each text, so that texts are read once
    rules = learn(measured, labels)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails_limits().alias("base_failed"), (~fails_limits() & ~rules.rejects()).alias("kept"),
        rules.first_rule().alias("rule"))
