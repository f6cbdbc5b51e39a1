"""Find secrets: fixed patterns, and strings that look random rather than named.

Two character Markov models are counted: one over the strings that the fixed patterns mark as
secrets, one over all other words, names and numbers of the corpus, each different one once. A
string's log-likelihood ratio between the two tells a random token from an ordinary one. Every long
string without a label is judged, by the counts of the others.

A null text is an empty one and has no secrets. Where the fixed patterns mark nothing there is no
sample of secrets, and no string counts as random.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.llm.frames import keyed
from paywatch.llm.spans import as_kind, listed, matches

KEYWORDS = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
ASSIGN = KEYWORDS + r"""["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
#: The value in an assignment: what follows the last character that can't be part of one.
ASSIGNED = r"""^""" + KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Strings long enough to judge by their characters, and what stands between strings of any length.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
BETWEEN = r"[^A-Za-z0-9+/_=-]++"
#: A string with fewer different characters, such as a ruled line, is not random.
LEAST_CHARACTERS = 6

KINDS = ("assign", "access", "hex", "random")
#: A string counts as random from this mean log-likelihood ratio (in nats per character pair) on.
LEAST_RATIO = 0.5
SMOOTHING = 0.5


def known_kinds(text: str = "text") -> dict:
    """For each kind with a fixed pattern, its valid matches in the column `text`."""
    return {
        "assign": F.filter(matches(text, ASSIGN), lambda m: F.char_length(F.regexp_extract(m["value"], ASSIGNED, 1)) >= 6),
        "access": matches(text, ACCESS),
        "hex": matches(text, HEX),
    }


def found_tokens(docs: DataFrame) -> DataFrame:
    """One row per document: its matches of each fixed pattern and its long strings."""
    rows = keyed(docs).select("*", *(found.alias(kind) for kind, found in known_kinds().items()),
                              matches("text", TOKEN).alias("tokens"))
    base = F.concat(*(as_kind(F.col(kind), i, kind) for i, kind in enumerate(KINDS[:-1])))
    inside = lambda t: F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    return (
        rows.select("row_key", "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:-1]), base.alias("base"), "tokens")
        .withColumn("tokens", F.transform("tokens", lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("value"), inside(t).alias("known"))))
    )


def _pairs(values: DataFrame) -> DataFrame:
    """Each value's adjacent character pairs, a blank standing before its first character."""
    before, after = F.split(F.concat(F.lit(" "), F.col("value")), ""), F.split("value", "")
    return values.withColumn("pair", F.explode(F.zip_with(before, after, lambda a, b: F.concat(a, b)))).where(F.length("pair") == 2)


def character_models(values: DataFrame) -> DataFrame:
    """For every character pair seen: how many secrets' and ordinary strings' pairs are it, and begin with its first character.

    `values` has one row per different `value`, with `known` true for secrets. The table has at
    most one row per pair of the 65 characters of a string.
    """
    pairs = _pairs(values).groupBy("pair").agg(F.count_if("known").alias("secret"), F.count_if(~F.col("known")).alias("named"))
    before = pairs.groupBy(F.left("pair", F.lit(1)).alias("first")).agg(
        F.sum("secret").alias("all_secret"), F.sum("named").alias("all_named"))
    return pairs.join(F.broadcast(before), F.left("pair", F.lit(1)) == F.col("first")).drop("first")


def random_strings(values: DataFrame) -> DataFrame:
    """The unlabelled `long` values that the models take for random; a value's own pairs are left out of the ordinary ones."""
    own = (
        _pairs(values.where("long and not known").where(F.size(F.array_distinct(F.split("value", ""))) >= LEAST_CHARACTERS))
        .groupBy(F.xxhash64("value").alias("id"), "pair").agg(F.count("*").alias("n"))
        .withColumn("all_n", F.sum("n").over(Window.partitionBy("id", F.left("pair", F.lit(1)))))
    )
    smooth = lambda part, whole: F.log((part + SMOOTHING) / (whole + SMOOTHING * 65))
    ratio = smooth(F.col("secret"), F.col("all_secret")) - smooth(F.col("named") - F.col("n"), F.col("all_named") - F.col("all_n"))
    # Every string has a pair that begins with the blank, so without secrets its count is zero.
    return (
        own.join(F.broadcast(character_models(values)), "pair").groupBy("id")
        .agg((F.sum(F.col("n") * ratio) / F.sum("n")).alias("ratio"), F.max(F.when(F.left("pair", F.lit(1)) == " ", F.col("all_secret"))).alias("secrets"))
        .where((F.col("ratio") >= LEAST_RATIO) & (F.col("secrets") > 0)).select("id")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: row_key, doc_id, counts of the fixed kinds, `base` and `marked`.

    `base` has the spans of the fixed patterns and `marked` these and the strings judged random,
    each an array of (start, place, kind, end) with code point positions.
    """
    found = found_tokens(docs).checkpoint()
    words = docs.select(F.explode(F.split("text", BETWEEN)).alias("value")).where(F.length("value") > 1)
    values = (
        words.select("value", F.lit(False).alias("known"), F.lit(False).alias("long"))
        .union(found.select(F.explode("tokens").alias("t")).select("t.value", "t.known", F.lit(True)))
        .groupBy("value").agg(F.max("known").alias("known"), F.max("long").alias("long")).checkpoint()
    )
    more = (
        found.dropDuplicates(["row_key"]).select("row_key", F.explode("tokens").alias("t")).where(~F.col("t.known"))
        .select("row_key", F.xxhash64("t.value").alias("id"), "t.start", "t.end")
        .join(random_strings(values), "id")
        .groupBy("row_key").agg(F.collect_list(F.struct(
            "start", F.lit(len(KINDS) - 1).alias("place"), F.lit(KINDS[-1]).alias("kind"), "end")).alias("more"))
    )
    return (
        found.drop("tokens").join(more, "row_key", "left")
        .withColumn("marked", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more")))
        .drop("more")
    )


def report(found: DataFrame) -> DataFrame:
    """Spans as text, with a digest of those that the fixed patterns give."""
    return found.select(
        "doc_id", *(f"n_{kind}" for kind in KINDS[:-1]),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("marked").alias("spans"))
