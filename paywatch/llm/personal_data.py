"""Find personal data: fixed patterns for known kinds, and contexts learned from them.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers. These
finds are seeds. The words next to an identifier form lexical patterns, such as `account number _`,
whatever the identifier looks like. Patterns and the identifiers they catch are a graph: a
pattern is trusted when most of what it catches is known or caught by other trusted patterns. A
few exchanges of scores settle this, and the trusted patterns mark identifiers that no fixed
pattern covers, but not ordinary numbers, which stand in many other contexts too.

A null text is an empty one and has no personal data. Rows that repeat are marked alike.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywatch.llm.frames import keyed, lowered
from paywatch.llm.spans import CONTEXT, as_kind, listed, matches

# Each pattern starts only where a run of its characters starts, or where the last match
# ended, so that long runs take linear time. The matches are those of the plain patterns.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A word with a digit or an at sign in it, from the word's start.
IDENTIFIER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: What surrounds the identifier in such a word.
AROUND = r"^[^\p{L}0-9]+|[^\p{L}0-9]+$"

KINDS = ("email", "ip", "card", "phone", "context")
ROUNDS = 3
#: A pattern marks new identifiers from this many different known ones and this trust on.
LEAST_SEEDS, LEAST_TRUST = 5, 0.8
#: An identifier is an ordinary number if fewer of the contexts it stands in are trusted.
LEAST_SHARE = 0.25


def _digits(value):
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits):
    """The check that card numbers satisfy: double every second digit from the right."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: d.cast("int") * (1 + i % 2) - F.when((i % 2 == 1) & (d.cast("int") > 4), 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def known_kinds(text: str = "text") -> dict:
    """For each kind with a fixed pattern, its valid matches in the column `text`."""
    card = lambda m: F.char_length(_digits(m["value"])).between(14, 19) & passes_luhn(_digits(m["value"]))
    none = matches(text, "(?!)")
    return {
        "email": F.when(F.contains(F.col(text), F.lit("@")), matches(text, EMAIL)).otherwise(F.slice(none, 1, 0)),
        "ip": F.filter(matches(text, IP), lambda m: m["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        "card": F.filter(matches(text, CARD), card),
        "phone": F.when(F.contains(F.col(text), F.lit("+")), F.filter(
            matches(text, PHONE), lambda m: F.char_length(_digits(m["value"])).between(10, 15))).otherwise(F.slice(none, 1, 0)),
    }


def _contexts(before, after):
    """Up to three patterns: the word before an identifier, the two words before it, and the word after it."""
    words = F.regexp_extract_all(lowered(before), F.lit(r"\p{L}+"), F.lit(0))
    following = F.regexp_extract(lowered(after), r"\p{L}+", 0)
    return F.array(
        F.when(F.size(words) > 0, F.xxhash64(F.lit(0), F.element_at(words, -1))),
        F.when(F.size(words) > 1, F.xxhash64(F.lit(1), F.element_at(words, -2), F.element_at(words, -1))),
        F.when(following != "", F.xxhash64(F.lit(2), following)))


def _in_contexts(words: DataFrame) -> DataFrame:
    """A row for each pattern that an identifier-like word `w` stands in.

    The three kinds of pattern are judged apart, so `identifier` differs between them: two
    patterns around the same place say nothing new about each other.
    """
    return words.select("*", F.posexplode("w.patterns").alias("view", "pattern")).where("pattern is not null").withColumn(
        "identifier", F.xxhash64("view", "w.identifier"))


def found_identifiers(docs: DataFrame) -> DataFrame:
    """One row per document: its matches of each fixed pattern and its identifier-like words."""
    rows = keyed(docs).select("*", *(found.alias(kind) for kind, found in known_kinds().items()),
                              matches("text", IDENTIFIER).alias("words"))
    # The text after a word is what comes before the next one, or the rest.
    rest = F.substring(F.col("text"), F.element_at("words", -1)["end"] + 1, F.lit(CONTEXT))
    following = lambda i: F.coalesce(F.get("words", i + 1)["since"], F.col("rest"))
    base = F.concat(*(as_kind(F.col(kind), i, kind) for i, kind in enumerate(KINDS[:-1])))
    covered = lambda w: F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"]))
    return (
        rows.select("row_key", "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:-1]), base.alias("base"), "words",
                    F.when(F.size("words") > 0, rest).alias("rest"))
        .withColumn("words", F.transform("words", lambda w, i: F.struct(
            w["start"].alias("start"), w["end"].alias("end"), F.xxhash64(F.regexp_replace(w["value"], AROUND, "")).alias("identifier"),
            _contexts(w["before"], following(i)).alias("patterns"), covered(w).alias("known"))))
        .drop("rest")
    )


def trusted_patterns(found: DataFrame) -> DataFrame:
    """The trusted patterns, each with the identifiers that it may mark.

    A pattern's trust is the share of its identifiers that are known, or that other trusted
    patterns catch; these count by the trust of those patterns. What only the pattern itself
    catches counts against it.
    """
    edges = (
        _in_contexts(found.select(F.explode("words").alias("w")))
        .groupBy("pattern", "identifier").agg(F.max(F.col("w.known").cast("double")).alias("known"))
    ).checkpoint()
    contexts = edges.groupBy("identifier").agg(F.count("*").alias("contexts"))
    # A pattern with too few different identifiers can never be trusted, whatever the scores.
    wide = edges.groupBy("pattern").count().where(F.col("count") >= LEAST_SEEDS).select("pattern")
    edges = edges.join(wide, "pattern").join(contexts, "identifier").checkpoint()
    scored = edges.withColumn("score", F.col("known"))
    for _ in range(ROUNDS):
        patterns = (
            scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 0.5)).alias("trust"), F.count_if(F.col("score") > 0).alias("seeds"))
            .where((F.col("trust") >= LEAST_TRUST) & (F.col("seeds") >= LEAST_SEEDS)).select("pattern", "trust").checkpoint()
        )
        caught = edges.join(patterns, "pattern").groupBy("identifier").agg(F.sum("trust").alias("all_trust"), F.count("*").alias("trusted"))
        others = F.col("trusted") - F.when(F.col("trust").isNull(), 0).otherwise(1)
        scored = edges.join(patterns, "pattern", "left").join(caught, "identifier", "left").withColumn("score", F.when(
            F.col("known") > 0, 1.0).when((others > 0) & (others >= LEAST_SHARE * (F.col("contexts") - 1)),
            (F.col("all_trust") - F.coalesce("trust", F.lit(0.0))) / others).otherwise(0.0)).drop("trust", "all_trust", "trusted")
    return edges.join(patterns, "pattern").join(caught, "identifier").where(
        F.col("trusted") >= LEAST_SHARE * F.col("contexts")).select("pattern", "identifier")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: row_key, doc_id, counts of the fixed kinds, `base` and `marked`.

    `base` has the spans of the fixed patterns and `marked` these and the learned ones, each an
    array of (start, place, kind, end) with code point positions.
    """
    found = found_identifiers(docs).checkpoint()
    learned = (
        _in_contexts(found.dropDuplicates(["row_key"]).select("row_key", F.explode("words").alias("w")).where(~F.col("w.known")))
        .select("row_key", "pattern", "identifier", "w.start", "w.end")
        .join(trusted_patterns(found), ["pattern", "identifier"])
        .groupBy("row_key").agg(F.collect_set(F.struct(
            "start", F.lit(len(KINDS) - 1).alias("place"), F.lit(KINDS[-1]).alias("kind"), "end")).alias("more"))
    )
    return (
        found.drop("words").join(learned, "row_key", "left")
        .withColumn("marked", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")))
        .drop("more")
    )


def masked(text, spans):
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    merged = F.aggregate(
        F.sort_array(spans), F.expr("cast(struct(0, '') as struct<at:int,out:string>)"),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(
                done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                F.lit("<"), s["kind"], F.lit(">"))).alias("out"))),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, merged).otherwise(text)


def report(found: DataFrame) -> DataFrame:
    """Spans as text, with a digest of those that the fixed patterns give."""
    return found.select(
        "doc_id", *(f"n_{kind}" for kind in KINDS[:-1]),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("marked").alias("spans"))
